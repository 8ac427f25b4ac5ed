-- Staged artists: trimmed key, title-cased name, genre family, lower-cased status.
SELECT trim(artist_id, ' ') AS artist_id,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(artist_name, ' ')), '[^\t\n\x0B\f\r !-&(-/:-<>-@\[-_{-~]+|[\t\n\x0B\f\r !-&(-/:-<>-@\[-_{-~]'),
           lambda p: upper(left(p, 1)) || substr(p, 2)), '') AS artist_name,
       trim(genre, ' ') AS genre,
       CASE
         WHEN lower(trim(genre, ' ')) IN ('indie pop', 'synthpop', 'pop', 'latin pop', 'dance pop', 'jazz pop') THEN 'Pop'
         WHEN lower(trim(genre, ' ')) IN ('alternative r&b', 'neo-soul') THEN 'R&B'
         WHEN lower(trim(genre, ' ')) IN ('hip-hop', 'alternative hip-hop') THEN 'Hip-Hop'
         WHEN lower(trim(genre, ' ')) IN ('alternative', 'indie rock', 'pop punk') THEN 'Rock'
         WHEN lower(trim(genre, ' ')) IN ('folk', 'singer-songwriter') THEN 'Folk'
         WHEN lower(trim(genre, ' ')) = 'country' THEN 'Country'
         WHEN lower(trim(genre, ' ')) = 'electronic' THEN 'Electronic'
         WHEN lower(trim(genre, ' ')) = 'afrobeats' THEN 'World'
         ELSE 'Other'
       END AS genre_group,
       signed_date,
       lower(trim(artist_status, ' ')) AS artist_status
FROM artists
