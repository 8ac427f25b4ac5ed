-- Plays of the promoted artist during each observed campaign against the equally long period before.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL), c AS (SELECT campaign_id, trim(artist_id, ' ') AS artist_id, spend, start_date, end_date, (end_date - start_date + 1) AS days FROM marketing_campaigns WHERE campaign_id <> '' AND trim(artist_id, ' ') <> '' AND start_date IS NOT NULL AND start_date <= end_date AND end_date <= DATE '2026-08-15'),
p AS (SELECT m.artist_id, CAST(s.stream_timestamp AS DATE) AS d, count(*) AS n
      FROM stream_events s JOIN m ON s.track_id = m.track_id WHERE s.stream_timestamp IS NOT NULL GROUP BY 1, 2),
x AS (
  SELECT c.campaign_id, c.artist_id, c.days::INTEGER AS campaign_days,
         coalesce((SELECT sum(n) FROM p WHERE p.artist_id = c.artist_id AND p.d BETWEEN c.start_date AND c.end_date), 0)::BIGINT AS plays_during,
         coalesce((SELECT sum(n) FROM p WHERE p.artist_id = c.artist_id
                     AND p.d BETWEEN c.start_date - c.days::INTEGER AND c.start_date - 1), 0)::BIGINT AS plays_before
  FROM c
)
SELECT *, plays_during::DOUBLE / nullif(plays_before, 0) AS lift FROM x
