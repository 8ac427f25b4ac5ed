WITH owners AS (SELECT trim(track_id, ' ') AS id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks GROUP BY 1),
fans AS (
  SELECT DISTINCT o.artist_id, s.listener_id FROM stream_events s JOIN owners o ON o.id = s.track_id
  WHERE o.artist_id IS NOT NULL AND trim(s.listener_id, ' ') <> ''),
sizes AS (SELECT artist_id, count(*) AS n FROM fans GROUP BY 1),
pairs AS (
  SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_listeners
  FROM fans a JOIN fans b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, p.shared_listeners::DOUBLE / (x.n + y.n - p.shared_listeners) AS similarity
  FROM pairs p JOIN sizes x ON x.artist_id = p.artist_id JOIN sizes y ON y.artist_id = p.other_artist_id)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, shared_listeners DESC, other_artist_id) AS INTEGER) AS overlap_rank,
  other_artist_id, shared_listeners, similarity
FROM scored QUALIFY overlap_rank <= 10
