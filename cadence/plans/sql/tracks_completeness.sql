-- Missing track attributes and the release-date range.
SELECT coalesce(sum(CASE WHEN artist_id IS NULL OR trim(artist_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_artist_id,
       coalesce(sum(CASE WHEN track_name IS NULL OR trim(track_name, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_track_name,
       coalesce(sum(CASE WHEN duration_ms IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_duration_ms,
       coalesce(sum(CASE WHEN release_date IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_release_date,
       min(release_date) AS earliest_release_date,
       max(release_date) AS latest_release_date
FROM tracks
