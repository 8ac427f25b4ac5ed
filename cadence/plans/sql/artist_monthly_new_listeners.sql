-- New listeners per artist and month (first play of the artist), with the running total.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
f AS (
  SELECT m.artist_id, s.listener_id, date_trunc('month', min(s.stream_timestamp))::DATE AS month
  FROM stream_events s JOIN m ON s.track_id = m.track_id
  WHERE s.stream_timestamp IS NOT NULL AND s.listener_id IS NOT NULL AND trim(s.listener_id, ' ') <> ''
  GROUP BY 1, 2
), n AS (SELECT artist_id, month, count(*) AS new_listeners FROM f GROUP BY 1, 2)
SELECT artist_id, month, new_listeners::BIGINT AS new_listeners,
       sum(new_listeners) OVER (PARTITION BY artist_id ORDER BY month)::BIGINT AS cumulative_listeners
FROM n
