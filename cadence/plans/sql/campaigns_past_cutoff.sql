-- Campaigns ending after the observation cutoff.
SELECT campaign_id, artist_id, campaign_name, channel, start_date, end_date, spend
FROM marketing_campaigns WHERE end_date > DATE '2026-08-15' ORDER BY end_date
