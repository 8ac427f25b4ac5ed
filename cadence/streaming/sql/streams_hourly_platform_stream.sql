-- Final hourly counts per trimmed platform, late rows included.
SELECT date_trunc('hour', stream_timestamp) AS window_start,
       date_trunc('hour', stream_timestamp) + INTERVAL 1 HOUR AS window_end,
       trim(streaming_platform, ' ') AS streaming_platform,
       count(*)::BIGINT AS plays, sum(ms_played)::BIGINT AS total_ms_played
FROM stream_events WHERE stream_timestamp IS NOT NULL GROUP BY 1, 2, 3
