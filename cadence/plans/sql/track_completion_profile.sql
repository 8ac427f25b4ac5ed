-- Per catalogue track with a positive duration: plays, full and short plays, mean completion.
WITH d AS (SELECT track_id, max(duration_ms) AS d FROM tracks WHERE track_id IS NOT NULL AND duration_ms > 0 GROUP BY 1)
SELECT s.track_id, d.d::BIGINT AS duration_ms, count(*)::BIGINT AS plays,
       count(*) FILTER (WHERE s.ms_played >= d.d)::BIGINT AS full_plays,
       count(*) FILTER (WHERE s.ms_played < 30000)::BIGINT AS short_plays,
       avg(s.ms_played::DOUBLE / d.d) AS mean_completion
FROM stream_events s JOIN d ON s.track_id = d.track_id WHERE s.ms_played IS NOT NULL GROUP BY s.track_id, d.d
