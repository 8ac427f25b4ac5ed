-- Per artist, month and normalised play source: plays, listeners and share of the artist's plays that month.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
mix AS (
  SELECT m.artist_id, date_trunc('month', s.stream_timestamp)::DATE AS month,
         CASE WHEN s.stream_source IS NULL OR trim(s.stream_source, ' ') = '' THEN 'unknown' ELSE lower(trim(s.stream_source, ' ')) END AS stream_source,
         count(*)::BIGINT AS plays, count(DISTINCT s.listener_id)::BIGINT AS listeners
  FROM stream_events s JOIN m ON s.track_id = m.track_id
  WHERE s.stream_timestamp IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT artist_id, month, stream_source, plays, listeners,
       (plays / sum(plays) OVER (PARTITION BY artist_id, month))::DOUBLE AS play_share
FROM mix
