-- Per played track id: distinct listeners (the job counts them exactly) and plays.
SELECT track_id, count(DISTINCT listener_id)::BIGINT AS approx_listeners, count(*)::BIGINT AS plays
FROM stream_events WHERE track_id IS NOT NULL GROUP BY 1
