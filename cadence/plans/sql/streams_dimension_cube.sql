-- Plays and listening time over every grouping of platform, country and device.
WITH s AS (
  SELECT trim(streaming_platform, ' ') AS streaming_platform,
         CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'unknown' ELSE country END AS country,
         CASE WHEN device_type IS NULL OR trim(device_type, ' ') = '' THEN 'unknown' ELSE device_type END AS device_type,
         ms_played
  FROM stream_events
)
SELECT streaming_platform, country, device_type,
       grouping(streaming_platform, country, device_type)::INTEGER AS grouping_level,
       count(*)::BIGINT AS plays, sum(ms_played)::BIGINT AS total_ms_played
FROM s GROUP BY CUBE (streaming_platform, country, device_type)
