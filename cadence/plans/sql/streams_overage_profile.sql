-- Plays longer than their track, by threshold; exact rounded mean of the overages.
WITH d AS (
  SELECT (s.ms_played - t.duration_ms)::HUGEINT AS diff
  FROM stream_events s JOIN tracks t ON s.track_id = t.track_id
), a AS (
  SELECT coalesce(sum(CASE WHEN diff > 0 THEN 1 ELSE 0 END), 0)::BIGINT AS any_overage,
         coalesce(sum(CASE WHEN diff > 1000 THEN 1 ELSE 0 END), 0)::BIGINT AS over_by_more_than_1_second,
         coalesce(sum(CASE WHEN diff > 5000 THEN 1 ELSE 0 END), 0)::BIGINT AS over_by_more_than_5_seconds,
         coalesce(sum(CASE WHEN diff > 10000 THEN 1 ELSE 0 END), 0)::BIGINT AS over_by_more_than_10_seconds,
         min(CASE WHEN diff > 0 THEN diff END)::BIGINT AS minimum_overage_ms,
         max(diff)::BIGINT AS maximum_difference_ms,
         sum(CASE WHEN diff > 0 THEN diff END) AS pos_sum,
         count(CASE WHEN diff > 0 THEN diff END)::HUGEINT AS pos_n
  FROM d
)
SELECT any_overage, over_by_more_than_1_second, over_by_more_than_5_seconds, over_by_more_than_10_seconds,
       minimum_overage_ms, maximum_difference_ms,
       CASE WHEN pos_n > 0 THEN ((200 * pos_sum + pos_n) // (2 * pos_n))::DECIMAL(38,0) / 100 END AS average_overage_ms
FROM a
