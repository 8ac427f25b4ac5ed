-- Per artist and month: plays, engagements by type and engagements per play.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
p AS (
  SELECT m.artist_id, date_trunc('month', s.stream_timestamp)::DATE AS month, count(*) AS plays
  FROM stream_events s JOIN m ON s.track_id = m.track_id
  WHERE s.stream_timestamp IS NOT NULL GROUP BY 1, 2),
e AS (
  SELECT m.artist_id, date_trunc('month', x.event_timestamp)::DATE AS month,
         count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'save') AS saves,
         count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'share') AS shares,
         count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'playlist_add') AS playlist_adds
  FROM engagement_events x JOIN m ON x.track_id = m.track_id
  WHERE x.event_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(p.artist_id, e.artist_id) AS artist_id, coalesce(p.month, e.month) AS month,
       coalesce(p.plays, 0)::BIGINT AS plays,
       coalesce(e.saves, 0)::BIGINT AS saves, coalesce(e.shares, 0)::BIGINT AS shares,
       coalesce(e.playlist_adds, 0)::BIGINT AS playlist_adds,
       CASE WHEN coalesce(p.plays, 0) > 0
            THEN (coalesce(e.saves, 0) + coalesce(e.shares, 0) + coalesce(e.playlist_adds, 0))::DOUBLE / p.plays END
         AS engagement_rate
FROM p FULL OUTER JOIN e ON p.artist_id = e.artist_id AND p.month = e.month
