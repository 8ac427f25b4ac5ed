-- Play ids delivered more than once and how many distinct versions they have.
SELECT stream_id, count(*)::BIGINT AS row_count,
       count(DISTINCT (listener_id, track_id, stream_timestamp, ms_played, streaming_platform, country, stream_source, device_type))::BIGINT
         AS version_count
FROM stream_events WHERE stream_id IS NOT NULL GROUP BY stream_id HAVING count(*) > 1
