-- Every play, with overage marked against the largest positive duration of its track id.
WITH d AS (
  SELECT track_id, max(CASE WHEN duration_ms > 0 THEN duration_ms END) AS dur
  FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id
)
SELECT s.*,
       coalesce(s.ms_played > d.dur, false) AS is_overage,
       CASE WHEN s.ms_played > d.dur THEN s.ms_played - d.dur END AS overage_ms,
       CASE WHEN s.ms_played > d.dur THEN d.dur ELSE s.ms_played END AS ms_played_capped
FROM stream_events s LEFT JOIN d ON s.track_id = d.track_id
