WITH campaigns AS (
  SELECT row_number() OVER () AS n, trim(artist_id, ' ') AS artist_id, coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel_group,
    start_date, end_date, spend
  FROM (SELECT DISTINCT * FROM marketing_campaigns)
  WHERE trim(campaign_id, ' ') <> '' AND trim(artist_id, ' ') <> '' AND start_date <= end_date AND end_date <= DATE '2026-08-15' - 28 AND spend >= 0),
owners AS (SELECT trim(track_id, ' ') AS id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks GROUP BY 1),
heard AS (
  SELECT o.artist_id, s.listener_id, CAST(s.stream_timestamp AS DATE) AS day FROM stream_events s JOIN owners o ON o.id = s.track_id
  WHERE o.artist_id IS NOT NULL AND trim(s.listener_id, ' ') <> '' AND s.stream_timestamp IS NOT NULL),
firsts AS (SELECT artist_id, listener_id, min(day) AS first FROM heard GROUP BY 1, 2),
won AS (SELECT f.*, EXISTS (SELECT 1 FROM heard h WHERE h.artist_id = f.artist_id AND h.listener_id = f.listener_id
          AND h.day BETWEEN f.first + 1 AND f.first + 28) AS lasts FROM firsts f),
credits AS (
  SELECT c.n, w.lasts, 1.0::DOUBLE / count(*) OVER (PARTITION BY w.artist_id, w.listener_id) AS part
  FROM won w JOIN campaigns c ON c.artist_id = w.artist_id AND w.first BETWEEN c.start_date AND c.end_date),
per_campaign AS (SELECT n, sum(part) AS fresh, coalesce(sum(part) FILTER (lasts), 0) AS lasting FROM credits GROUP BY 1)
SELECT channel_group, count(*) AS campaigns, CAST(sum(spend) AS DECIMAL(38,2)) AS total_spend, coalesce(sum(fresh), 0) AS new_listeners,
  coalesce(sum(lasting), 0) AS lasting_listeners, sum(spend)::DOUBLE / nullif(coalesce(sum(lasting), 0), 0) AS cost_per_lasting_listener
FROM campaigns LEFT JOIN per_campaign USING (n) GROUP BY 1
