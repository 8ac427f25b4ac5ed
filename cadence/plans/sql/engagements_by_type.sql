-- Engagements per raw type value.
SELECT event_type, count(*)::BIGINT AS event_count
FROM engagement_events GROUP BY event_type ORDER BY event_type ASC NULLS LAST
