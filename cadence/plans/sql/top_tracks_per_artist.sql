-- Each artist's three most played tracks, ties by track id.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
p AS (SELECT m.artist_id, s.track_id, count(*) AS plays FROM stream_events s JOIN m ON s.track_id = m.track_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY plays DESC, track_id) AS track_rank FROM p)
SELECT artist_id, track_rank::INTEGER AS track_rank, track_id, plays::BIGINT AS plays FROM r WHERE track_rank <= 3
