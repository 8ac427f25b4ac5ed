-- Staged artists per genre family.
WITH a AS (
  SELECT trim(artist_id, ' ') AS artist_id,
         CASE
           WHEN lower(trim(genre, ' ')) IN ('indie pop', 'synthpop', 'pop', 'latin pop', 'dance pop', 'jazz pop') THEN 'Pop'
           WHEN lower(trim(genre, ' ')) IN ('alternative r&b', 'neo-soul') THEN 'R&B'
           WHEN lower(trim(genre, ' ')) IN ('hip-hop', 'alternative hip-hop') THEN 'Hip-Hop'
           WHEN lower(trim(genre, ' ')) IN ('alternative', 'indie rock', 'pop punk') THEN 'Rock'
           WHEN lower(trim(genre, ' ')) IN ('folk', 'singer-songwriter') THEN 'Folk'
           WHEN lower(trim(genre, ' ')) = 'country' THEN 'Country'
           WHEN lower(trim(genre, ' ')) = 'electronic' THEN 'Electronic'
           WHEN lower(trim(genre, ' ')) = 'afrobeats' THEN 'World'
           ELSE 'Other' END AS genre_group
  FROM artists
)
SELECT genre_group, count(*)::BIGINT AS artist_rows,
       count(DISTINCT CASE WHEN artist_id <> '' THEN artist_id END)::BIGINT AS distinct_artists
FROM a GROUP BY genre_group
