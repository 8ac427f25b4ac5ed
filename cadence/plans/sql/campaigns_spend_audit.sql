-- Impossible rows and the spend summary; exact mean rounded half away from zero.
WITH a AS (
  SELECT coalesce(sum(CASE WHEN start_date > end_date THEN 1 ELSE 0 END), 0)::BIGINT AS impossible_dates,
         coalesce(sum(CASE WHEN spend < 0 THEN 1 ELSE 0 END), 0)::BIGINT AS impossible_spend,
         sum(spend) AS total_spend, min(spend) AS minimum_spend, max(spend) AS maximum_spend,
         sum(spend * 100)::HUGEINT AS cents, count(spend)::HUGEINT AS n,
         min(start_date) AS earliest_campaign_start, max(end_date) AS latest_campaign_end
  FROM marketing_campaigns
)
SELECT impossible_dates, impossible_spend, total_spend::DECIMAL(38,2) AS total_spend, minimum_spend, maximum_spend,
       CASE WHEN n > 0 THEN (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(38,0) / 100 END AS avg_spend,
       earliest_campaign_start, latest_campaign_end
FROM a
