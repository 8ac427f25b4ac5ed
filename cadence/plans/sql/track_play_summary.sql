-- Per played raw track id: plays, listeners, listening time, first and last play, catalogue flag.
SELECT s.track_id, count(*)::BIGINT AS plays, count(DISTINCT s.listener_id)::BIGINT AS listeners,
       sum(s.ms_played)::BIGINT AS total_ms_played, min(s.stream_timestamp) AS first_play,
       max(s.stream_timestamp) AS last_play,
       EXISTS (SELECT 1 FROM tracks t WHERE t.track_id = s.track_id) AS in_catalogue
FROM stream_events s WHERE s.track_id IS NOT NULL GROUP BY s.track_id
