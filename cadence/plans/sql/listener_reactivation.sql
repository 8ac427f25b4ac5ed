-- Per artist and month: active listeners as new, returning, or reactivated after three or more silent calendar months.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
active AS (
  SELECT DISTINCT m.artist_id, s.listener_id, date_trunc('month', s.stream_timestamp)::DATE AS month
  FROM stream_events s JOIN m ON s.track_id = m.track_id
  WHERE s.stream_timestamp IS NOT NULL AND s.listener_id IS NOT NULL AND trim(s.listener_id, ' ') <> ''),
tagged AS (
  SELECT *, lag(month) OVER (PARTITION BY artist_id, listener_id ORDER BY month) AS prev FROM active),
classified AS (
  SELECT artist_id, month,
         CASE WHEN prev IS NULL THEN 'new' WHEN prev <= month - INTERVAL 4 MONTH THEN 'reactivated' ELSE 'returning' END AS status
  FROM tagged)
SELECT artist_id, month, count(*)::BIGINT AS active_listeners,
       count(*) FILTER (WHERE status = 'new')::BIGINT AS new_listeners,
       count(*) FILTER (WHERE status = 'returning')::BIGINT AS returning_listeners,
       count(*) FILTER (WHERE status = 'reactivated')::BIGINT AS reactivated_listeners
FROM classified GROUP BY 1, 2
