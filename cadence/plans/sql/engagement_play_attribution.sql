WITH plays AS (
  SELECT listener_id, track_id, stream_timestamp, min(lower(trim(stream_source, ' '))) AS play_source
  FROM stream_events WHERE stream_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT e.*, p.stream_timestamp AS play_timestamp, p.play_source,
  CAST(floor((epoch_us(e.event_timestamp) - epoch_us(p.stream_timestamp)) / 1000000) AS BIGINT) AS seconds_since_play
FROM engagement_events e
ASOF LEFT JOIN plays p ON p.listener_id = e.listener_id AND p.track_id = e.track_id AND p.stream_timestamp <= e.event_timestamp
