-- Every raw spelling of each categorical value beside its normalised form.
WITH v AS (
  SELECT 'artists' AS table_name, 'genre' AS column_name, genre AS raw_value FROM artists
  UNION ALL SELECT 'artists', 'artist_status', artist_status FROM artists
  UNION ALL SELECT 'stream_events', 'streaming_platform', streaming_platform FROM stream_events
  UNION ALL SELECT 'stream_events', 'stream_source', stream_source FROM stream_events
  UNION ALL SELECT 'stream_events', 'country', country FROM stream_events
  UNION ALL SELECT 'stream_events', 'device_type', device_type FROM stream_events
  UNION ALL SELECT 'engagement_events', 'event_type', event_type FROM engagement_events
  UNION ALL SELECT 'marketing_campaigns', 'channel', channel FROM marketing_campaigns
), c AS (
  SELECT table_name, column_name, raw_value, lower(trim(raw_value, ' ')) AS normalised_value, count(*) AS row_count
  FROM v WHERE raw_value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT table_name, column_name, raw_value, normalised_value, row_count::BIGINT AS row_count,
       count(*) OVER (PARTITION BY table_name, column_name, normalised_value)::BIGINT AS variant_count
FROM c
