-- Shortest and longest durations in ms and in minutes (exact, halves away from zero).
WITH e AS (SELECT min(duration_ms)::HUGEINT AS lo, max(duration_ms)::HUGEINT AS hi FROM tracks)
SELECT lo::BIGINT AS shortest_track_ms,
       hi::BIGINT AS longest_track_ms,
       (sign(lo) * ((200 * abs(lo) + 60000) // 120000))::DECIMAL(38,0) / 100 AS shortest_track_minutes,
       (sign(hi) * ((200 * abs(hi) + 60000) // 120000))::DECIMAL(38,0) / 100 AS longest_track_minutes
FROM e
