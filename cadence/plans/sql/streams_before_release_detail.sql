-- Plays dated before the release of a track row with their exact track id.
SELECT s.stream_id, s.listener_id, s.track_id, s.stream_timestamp, t.release_date,
       (t.release_date - CAST(s.stream_timestamp AS DATE))::INTEGER AS days_before_release
FROM stream_events s JOIN tracks t ON s.track_id = t.track_id
WHERE CAST(s.stream_timestamp AS DATE) < t.release_date
