-- Per staged artist id on tracks: catalogue size, valid duration, release range, known flag.
WITH t AS (SELECT trim(track_id, ' ') AS track_id, trim(artist_id, ' ') AS artist_id,
                  CAST(duration_ms AS DECIMAL(38,0)) AS duration_ms, release_date FROM tracks)
SELECT artist_id, count(*)::BIGINT AS track_rows,
       count(DISTINCT CASE WHEN track_id <> '' THEN track_id END)::BIGINT AS distinct_tracks,
       sum(CASE WHEN duration_ms > 0 THEN duration_ms END)::DECIMAL(38,0) AS total_duration_ms,
       min(release_date) AS first_release, max(release_date) AS last_release,
       EXISTS (SELECT 1 FROM artists a WHERE trim(a.artist_id, ' ') = t.artist_id) AS known_artist
FROM t WHERE artist_id IS NOT NULL AND artist_id <> '' GROUP BY artist_id
