-- One profile row per column of every raw source.
SELECT 'artists' AS table_name, 'artist_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE artist_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(artist_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT artist_id)::BIGINT AS distinct_count FROM artists
UNION ALL
SELECT 'artists' AS table_name, 'artist_name' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE artist_name IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(artist_name, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT artist_name)::BIGINT AS distinct_count FROM artists
UNION ALL
SELECT 'artists' AS table_name, 'genre' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE genre IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(genre, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT genre)::BIGINT AS distinct_count FROM artists
UNION ALL
SELECT 'artists' AS table_name, 'signed_date' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE signed_date IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT signed_date)::BIGINT AS distinct_count FROM artists
UNION ALL
SELECT 'artists' AS table_name, 'artist_status' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE artist_status IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(artist_status, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT artist_status)::BIGINT AS distinct_count FROM artists
UNION ALL
SELECT 'tracks' AS table_name, 'track_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE track_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(track_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT track_id)::BIGINT AS distinct_count FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'artist_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE artist_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(artist_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT artist_id)::BIGINT AS distinct_count FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'track_name' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE track_name IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(track_name, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT track_name)::BIGINT AS distinct_count FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'duration_ms' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE duration_ms IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT duration_ms)::BIGINT AS distinct_count FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'release_date' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE release_date IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT release_date)::BIGINT AS distinct_count FROM tracks
UNION ALL
SELECT 'stream_events' AS table_name, 'stream_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE stream_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(stream_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT stream_id)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'listener_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE listener_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(listener_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT listener_id)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'track_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE track_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(track_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT track_id)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'stream_timestamp' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE stream_timestamp IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT stream_timestamp)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'ms_played' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE ms_played IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT ms_played)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'streaming_platform' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE streaming_platform IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(streaming_platform, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT streaming_platform)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'country' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE country IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(country, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT country)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'stream_source' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE stream_source IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(stream_source, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT stream_source)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'stream_events' AS table_name, 'device_type' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE device_type IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(device_type, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT device_type)::BIGINT AS distinct_count FROM stream_events
UNION ALL
SELECT 'engagement_events' AS table_name, 'engagement_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE engagement_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(engagement_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT engagement_id)::BIGINT AS distinct_count FROM engagement_events
UNION ALL
SELECT 'engagement_events' AS table_name, 'listener_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE listener_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(listener_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT listener_id)::BIGINT AS distinct_count FROM engagement_events
UNION ALL
SELECT 'engagement_events' AS table_name, 'track_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE track_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(track_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT track_id)::BIGINT AS distinct_count FROM engagement_events
UNION ALL
SELECT 'engagement_events' AS table_name, 'event_timestamp' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT event_timestamp)::BIGINT AS distinct_count FROM engagement_events
UNION ALL
SELECT 'engagement_events' AS table_name, 'event_type' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE event_type IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(event_type, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT event_type)::BIGINT AS distinct_count FROM engagement_events
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE campaign_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(campaign_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT campaign_id)::BIGINT AS distinct_count FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'artist_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE artist_id IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(artist_id, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT artist_id)::BIGINT AS distinct_count FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_name' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE campaign_name IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(campaign_name, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT campaign_name)::BIGINT AS distinct_count FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'channel' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE channel IS NULL)::BIGINT AS null_count, (count(*) FILTER (WHERE trim(channel, ' ') = ''))::BIGINT AS blank_count, count(DISTINCT channel)::BIGINT AS distinct_count FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'start_date' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE start_date IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT start_date)::BIGINT AS distinct_count FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'end_date' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE end_date IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT end_date)::BIGINT AS distinct_count FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'spend' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE spend IS NULL)::BIGINT AS null_count, (0)::BIGINT AS blank_count, count(DISTINCT spend)::BIGINT AS distinct_count FROM marketing_campaigns
