-- Plays per raw source value.
SELECT stream_source, count(*)::BIGINT AS stream_count
FROM stream_events GROUP BY stream_source ORDER BY stream_source ASC NULLS LAST
