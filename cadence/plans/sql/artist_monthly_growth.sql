-- Monthly plays and listeners per artist with change on the previous calendar month.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
mo AS (
  SELECT m.artist_id, date_trunc('month', s.stream_timestamp)::DATE AS month, count(*) AS plays,
         count(DISTINCT s.listener_id) AS listeners
  FROM stream_events s JOIN m ON s.track_id = m.track_id
  WHERE s.stream_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT a.artist_id, a.month, a.plays::BIGINT AS plays, a.listeners::BIGINT AS listeners,
       coalesce(b.plays, 0)::BIGINT AS previous_month_plays, coalesce(b.listeners, 0)::BIGINT AS previous_month_listeners,
       CASE WHEN coalesce(b.plays, 0) > 0 THEN (a.plays - b.plays)::DOUBLE / b.plays END AS play_growth
FROM mo a LEFT JOIN mo b ON a.artist_id = b.artist_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
