-- Key health of raw artists.
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT artist_id)::BIGINT AS distinct_artist_ids,
       coalesce(sum(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS null_artist_ids,
       coalesce(sum(CASE WHEN trim(artist_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS blank_artist_ids
FROM artists
