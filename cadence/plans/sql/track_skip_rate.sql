-- Per played track id and normalised play source: plays, plays under 30 seconds and the skip rate.
SELECT track_id,
       CASE WHEN stream_source IS NULL OR trim(stream_source, ' ') = '' THEN 'unknown' ELSE lower(trim(stream_source, ' ')) END AS stream_source,
       count(*)::BIGINT AS plays,
       count(*) FILTER (WHERE ms_played < 30000)::BIGINT AS short_plays,
       CASE WHEN count(ms_played) > 0 THEN (count(*) FILTER (WHERE ms_played < 30000))::DOUBLE / count(ms_played) END AS skip_rate
FROM stream_events WHERE track_id IS NOT NULL
GROUP BY 1, 2
