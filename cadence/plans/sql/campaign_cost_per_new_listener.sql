-- Spend per listener whose first-ever play of the promoted artist falls inside the observed campaign.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL), c AS (SELECT campaign_id, trim(artist_id, ' ') AS artist_id, spend, start_date, end_date, (end_date - start_date + 1) AS days FROM marketing_campaigns WHERE campaign_id <> '' AND trim(artist_id, ' ') <> '' AND start_date IS NOT NULL AND start_date <= end_date AND end_date <= DATE '2026-08-15'),
f AS (SELECT m.artist_id, s.listener_id, min(CAST(s.stream_timestamp AS DATE)) AS d
      FROM stream_events s JOIN m ON s.track_id = m.track_id
      WHERE s.stream_timestamp IS NOT NULL AND s.listener_id IS NOT NULL AND trim(s.listener_id, ' ') <> ''
      GROUP BY 1, 2),
x AS (
  SELECT c.campaign_id, c.artist_id, c.spend,
         (SELECT count(*) FROM f WHERE f.artist_id = c.artist_id AND f.d BETWEEN c.start_date AND c.end_date)::BIGINT AS new_listeners
  FROM c
)
SELECT *, CASE WHEN new_listeners > 0 THEN spend::DOUBLE / new_listeners END AS cost_per_new_listener FROM x
