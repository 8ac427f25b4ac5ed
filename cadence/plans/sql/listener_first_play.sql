-- First and last play and play count per listener and track.
SELECT listener_id, track_id, min(stream_timestamp) AS first_stream_timestamp,
       max(stream_timestamp) AS last_stream_timestamp, count(*)::BIGINT AS play_count
FROM stream_events WHERE listener_id IS NOT NULL AND track_id IS NOT NULL GROUP BY 1, 2
