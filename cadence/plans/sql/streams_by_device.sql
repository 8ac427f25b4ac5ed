-- Plays per raw device value.
SELECT device_type, count(*)::BIGINT AS stream_count
FROM stream_events GROUP BY device_type ORDER BY device_type ASC NULLS LAST
