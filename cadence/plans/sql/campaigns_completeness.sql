-- Key health and missing values over raw campaigns.
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT campaign_id)::BIGINT AS distinct_campaign_ids,
       coalesce(sum(CASE WHEN campaign_id IS NULL OR trim(campaign_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_campaign_ids,
       coalesce(sum(CASE WHEN campaign_name IS NULL OR trim(campaign_name, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_campaign_names,
       coalesce(sum(CASE WHEN artist_id IS NULL OR trim(artist_id, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_artist_ids,
       coalesce(sum(CASE WHEN channel IS NULL OR trim(channel, ' ') = '' THEN 1 ELSE 0 END), 0)::BIGINT AS missing_channels,
       coalesce(sum(CASE WHEN start_date IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_start_dates,
       coalesce(sum(CASE WHEN end_date IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_end_dates,
       coalesce(sum(CASE WHEN spend IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS missing_spend
FROM marketing_campaigns
