-- Distinct raw plays over all nine columns.
SELECT DISTINCT * FROM stream_events
