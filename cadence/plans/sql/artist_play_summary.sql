-- Per artist: plays, listeners, tracks played and listening time.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL)
SELECT m.artist_id, count(*)::BIGINT AS plays, count(DISTINCT s.listener_id)::BIGINT AS listeners,
       count(DISTINCT s.track_id)::BIGINT AS tracks_played, sum(s.ms_played)::BIGINT AS total_ms_played
FROM stream_events s JOIN m ON s.track_id = m.track_id GROUP BY m.artist_id
