-- Campaigns and spend per normalised channel and start month.
SELECT CASE WHEN channel IS NULL OR trim(channel, ' ') = '' THEN 'unknown' ELSE lower(trim(channel, ' ')) END AS channel_group,
       date_trunc('month', start_date)::DATE AS start_month, count(*)::BIGINT AS campaigns,
       sum(spend)::DECIMAL(38,2) AS total_spend, count(*) FILTER (WHERE spend < 0)::BIGINT AS negative_spend_rows
FROM marketing_campaigns WHERE start_date IS NOT NULL GROUP BY 1, 2
