-- Per artist and month: listeners and plays by fan tier (plays of the artist in the month).
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
fans AS (
  SELECT m.artist_id, s.listener_id, date_trunc('month', s.stream_timestamp)::DATE AS month, count(*) AS plays
  FROM stream_events s JOIN m ON s.track_id = m.track_id
  WHERE s.stream_timestamp IS NOT NULL AND s.listener_id IS NOT NULL AND trim(s.listener_id, ' ') <> ''
  GROUP BY 1, 2, 3),
tiers AS (
  SELECT artist_id, month,
         CASE WHEN plays >= 10 THEN '10+' WHEN plays >= 5 THEN '5-9' WHEN plays >= 2 THEN '2-4' ELSE '1' END AS fan_tier,
         count(*)::BIGINT AS listeners, sum(plays)::BIGINT AS plays
  FROM fans GROUP BY 1, 2, 3)
SELECT artist_id, month, fan_tier, listeners, plays,
       (listeners / sum(listeners) OVER (PARTITION BY artist_id, month))::DOUBLE AS listener_share
FROM tiers
