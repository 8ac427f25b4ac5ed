WITH songs AS (
  SELECT trim(track_id, ' ') AS id, min(nullif(trim(artist_id, ' '), '')) AS artist_id, min(release_date) AS release_date
  FROM tracks WHERE trim(track_id, ' ') <> '' GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL AND min(release_date) IS NOT NULL),
heard AS (
  SELECT s.artist_id, s.release_date, CASE WHEN trim(e.listener_id, ' ') <> '' THEN e.listener_id END AS who, CAST(e.stream_timestamp AS DATE) AS day
  FROM stream_events e JOIN songs s ON s.id = e.track_id WHERE e.stream_timestamp IS NOT NULL),
firsts AS (SELECT artist_id, who, min(day) AS first FROM heard WHERE who IS NOT NULL GROUP BY 1, 2),
releases AS (
  SELECT artist_id, release_date, count(*) AS tracks FROM songs
  WHERE release_date BETWEEN DATE '2025-08-16' AND DATE '2026-08-15' - 27 GROUP BY 1, 2),
debuts AS (
  SELECT r.artist_id, r.release_date, any_value(r.tracks) AS tracks, count(h.day) FILTER (h.day < r.release_date + 7) AS plays_week_1,
    count(h.day) AS plays_4_weeks, count(DISTINCT h.who) AS listeners, count(DISTINCT h.who) FILTER (f.first >= r.release_date) AS new_listeners
  FROM releases r
  LEFT JOIN heard h ON h.artist_id = r.artist_id AND h.release_date = r.release_date AND h.day BETWEEN r.release_date AND r.release_date + 27
  LEFT JOIN firsts f ON f.artist_id = h.artist_id AND f.who = h.who GROUP BY 1, 2)
SELECT *, lag(plays_4_weeks) OVER (PARTITION BY artist_id ORDER BY release_date) AS previous_plays_4_weeks FROM debuts
