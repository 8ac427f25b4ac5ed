-- Campaign rows with at least one problem, naming each problem in a fixed order.
WITH x AS (
  SELECT *, list_filter([
      CASE WHEN campaign_id IS NULL OR trim(campaign_id, ' ') = '' THEN 'missing_campaign_id' END,
      CASE WHEN artist_id IS NULL OR trim(artist_id, ' ') = '' THEN 'missing_artist_id' END,
      CASE WHEN campaign_name IS NULL OR trim(campaign_name, ' ') = '' THEN 'missing_campaign_name' END,
      CASE WHEN channel IS NULL OR trim(channel, ' ') = '' THEN 'missing_channel' END,
      CASE WHEN start_date IS NULL THEN 'missing_start_date' END,
      CASE WHEN end_date IS NULL THEN 'missing_end_date' END,
      CASE WHEN spend IS NULL THEN 'missing_spend' END,
      CASE WHEN start_date > end_date THEN 'impossible_dates' END,
      CASE WHEN spend < 0 THEN 'impossible_spend' END], lambda v: v IS NOT NULL) AS issues
  FROM marketing_campaigns
)
SELECT * FROM x WHERE len(issues) > 0
