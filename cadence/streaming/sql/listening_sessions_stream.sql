WITH plays AS (
  SELECT listener_id, stream_timestamp AS moment, track_id, ms_played,
         lag(stream_timestamp) OVER (PARTITION BY listener_id ORDER BY stream_timestamp) AS before
  FROM stream_events
  WHERE stream_timestamp IS NOT NULL AND trim(listener_id, ' ') <> ''
),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR moment > before + INTERVAL 30 MINUTE)
              OVER (PARTITION BY listener_id ORDER BY moment) AS session
  FROM plays
)
SELECT listener_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS tracks, sum(ms_played)::BIGINT AS total_ms_played
FROM numbered
GROUP BY listener_id, session
