-- Overlapping same-artist, same-channel campaigns merged into continuous promotion periods.
WITH c AS (
  SELECT artist_id, channel, start_date, end_date, spend FROM marketing_campaigns
  WHERE artist_id IS NOT NULL AND channel IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= end_date
), o AS (
  SELECT *, max(end_date) OVER (PARTITION BY artist_id, channel ORDER BY start_date, end_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM c
), k AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_date > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY artist_id, channel ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS cluster
  FROM o
)
SELECT artist_id, channel, min(start_date) AS cluster_start, max(end_date) AS cluster_end,
       count(*)::BIGINT AS campaign_rows, sum(spend)::DECIMAL(38,2) AS total_spend
FROM k GROUP BY artist_id, channel, cluster
