-- Key health of raw tracks.
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT track_id)::BIGINT AS distinct_track_ids,
       count(DISTINCT track_name)::BIGINT AS distinct_track_names,
       coalesce(sum(CASE WHEN track_id IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS null_track_ids,
       coalesce(sum(CASE WHEN trim(track_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS blank_track_ids,
       coalesce(sum(CASE WHEN duration_ms <= 0 THEN 1 ELSE 0 END), 0)::BIGINT AS impossible_duration
FROM tracks
