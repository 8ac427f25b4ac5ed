-- Plays per raw platform value.
SELECT streaming_platform, count(*)::BIGINT AS stream_count
FROM stream_events GROUP BY streaming_platform ORDER BY streaming_platform ASC NULLS LAST
