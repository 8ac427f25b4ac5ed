-- Key health and missing values over every column of the raw plays.
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT stream_id)::BIGINT AS distinct_stream_ids,
       coalesce(sum(CASE WHEN stream_id IS NULL OR trim(stream_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_stream_ids,
       coalesce(sum(CASE WHEN listener_id IS NULL OR trim(listener_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_listener_ids,
       coalesce(sum(CASE WHEN track_id IS NULL OR trim(track_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_track_ids,
       coalesce(sum(CASE WHEN stream_timestamp IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_stream_timestamps,
       coalesce(sum(CASE WHEN ms_played IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_ms_played,
       coalesce(sum(CASE WHEN streaming_platform IS NULL OR trim(streaming_platform, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_platforms,
       coalesce(sum(CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_countries,
       coalesce(sum(CASE WHEN stream_source IS NULL OR trim(stream_source, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_stream_sources,
       coalesce(sum(CASE WHEN device_type IS NULL OR trim(device_type, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_device_types
FROM stream_events
