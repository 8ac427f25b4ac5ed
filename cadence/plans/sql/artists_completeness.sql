-- Missing artist attributes and the signing-date range.
SELECT coalesce(sum(CASE WHEN artist_name IS NULL OR trim(artist_name, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_artist_names,
       coalesce(sum(CASE WHEN genre IS NULL OR trim(genre, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_genres,
       coalesce(sum(CASE WHEN signed_date IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_signed_dates,
       coalesce(sum(CASE WHEN artist_status IS NULL OR trim(artist_status, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_artist_statuses,
       min(signed_date) AS earliest_signed_date,
       max(signed_date) AS latest_signed_date
FROM artists
