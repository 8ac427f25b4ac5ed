WITH usable AS (
  SELECT * FROM stream_events
  WHERE trim(stream_id, ' ') <> '' AND trim(listener_id, ' ') <> '' AND trim(track_id, ' ') <> ''
    AND stream_timestamp IS NOT NULL AND ms_played >= 0),
best AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY ms_played DESC, listener_id, track_id, stream_timestamp,
    streaming_platform NULLS FIRST, country NULLS FIRST, stream_source NULLS FIRST, device_type NULLS FIRST) = 1),
owners AS (SELECT trim(track_id, ' ') AS id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks GROUP BY 1),
longest AS (SELECT track_id AS id, max(duration_ms) AS duration_ms FROM tracks WHERE duration_ms > 0 GROUP BY 1)
SELECT b.stream_id, b.listener_id, b.track_id, b.stream_timestamp, b.ms_played, trim(b.streaming_platform, ' ') AS streaming_platform,
  CASE WHEN trim(b.country, ' ') <> '' THEN b.country ELSE 'unknown' END AS country, lower(trim(b.stream_source, ' ')) AS stream_source,
  CASE WHEN trim(b.device_type, ' ') <> '' THEN b.device_type ELSE 'unknown' END AS device_type,
  o.artist_id, coalesce(b.ms_played > l.duration_ms, false) AS is_overage
FROM best b LEFT JOIN owners o ON o.id = b.track_id LEFT JOIN longest l ON l.id = b.track_id
