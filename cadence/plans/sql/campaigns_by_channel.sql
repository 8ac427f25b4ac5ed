-- Campaigns per raw channel value.
SELECT channel, count(*)::BIGINT AS campaign_count
FROM marketing_campaigns GROUP BY channel ORDER BY channel ASC NULLS LAST
