-- Plays of the other artists in the promoted artist's genre family during each observed campaign, against the equally long period before.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
fam AS (
  SELECT nullif(trim(artist_id, ' '), '') AS artist_id,
         min(CASE
               WHEN lower(trim(genre, ' ')) IN ('indie pop', 'synthpop', 'pop', 'latin pop', 'dance pop', 'jazz pop') THEN 'Pop'
               WHEN lower(trim(genre, ' ')) IN ('alternative r&b', 'neo-soul') THEN 'R&B'
               WHEN lower(trim(genre, ' ')) IN ('hip-hop', 'alternative hip-hop') THEN 'Hip-Hop'
               WHEN lower(trim(genre, ' ')) IN ('alternative', 'indie rock', 'pop punk') THEN 'Rock'
               WHEN lower(trim(genre, ' ')) IN ('folk', 'singer-songwriter') THEN 'Folk'
               WHEN lower(trim(genre, ' ')) = 'country' THEN 'Country'
               WHEN lower(trim(genre, ' ')) = 'electronic' THEN 'Electronic'
               WHEN lower(trim(genre, ' ')) = 'afrobeats' THEN 'World'
               ELSE 'Other'
             END) AS genre_group
  FROM artists WHERE nullif(trim(artist_id, ' '), '') IS NOT NULL GROUP BY 1),
c AS (SELECT campaign_id, trim(artist_id, ' ') AS artist_id, start_date, end_date, (end_date - start_date + 1) AS days FROM marketing_campaigns WHERE campaign_id <> '' AND trim(artist_id, ' ') <> '' AND start_date IS NOT NULL AND start_date <= end_date AND end_date <= DATE '2026-08-15'),
p AS (SELECT m.artist_id, f.genre_group, CAST(s.stream_timestamp AS DATE) AS d, count(*) AS n
      FROM stream_events s JOIN m ON s.track_id = m.track_id JOIN fam f ON f.artist_id = m.artist_id
      WHERE s.stream_timestamp IS NOT NULL GROUP BY 1, 2, 3),
x AS (
  SELECT c.campaign_id, c.artist_id, f.genre_group, c.days::INTEGER AS campaign_days,
         CASE WHEN f.genre_group IS NOT NULL THEN coalesce((SELECT sum(n) FROM p WHERE p.genre_group = f.genre_group AND p.artist_id <> c.artist_id
                     AND p.d BETWEEN c.start_date AND c.end_date), 0) END::BIGINT AS halo_plays_during,
         CASE WHEN f.genre_group IS NOT NULL THEN coalesce((SELECT sum(n) FROM p WHERE p.genre_group = f.genre_group AND p.artist_id <> c.artist_id
                     AND p.d BETWEEN c.start_date - c.days::INTEGER AND c.start_date - 1), 0) END::BIGINT AS halo_plays_before
  FROM c LEFT JOIN fam f ON f.artist_id = c.artist_id
)
SELECT *, halo_plays_during::DOUBLE / nullif(halo_plays_before, 0) AS halo_lift FROM x
