-- Per artist: plays, listeners, engagement and intentional-play share in the three fully
-- observed months before the 2026-08-15 cutoff (recent) and the three before them (prior),
-- recent campaign spend, and whether growth looks fan-driven or exposure-driven.
WITH m AS (SELECT trim(track_id, ' ') AS track_id, min(nullif(trim(artist_id, ' '), '')) AS artist_id FROM tracks WHERE track_id IS NOT NULL GROUP BY 1 HAVING min(nullif(trim(artist_id, ' '), '')) IS NOT NULL),
plays AS (
  SELECT m.artist_id, s.listener_id,
         CASE WHEN date_trunc('month', s.stream_timestamp) BETWEEN DATE '2026-05-01' AND DATE '2026-07-01' THEN 'recent'
              WHEN date_trunc('month', s.stream_timestamp) BETWEEN DATE '2026-02-01' AND DATE '2026-04-01' THEN 'prior' END AS period,
         CASE WHEN lower(trim(s.stream_source, ' ')) IN ('user_playlist', 'library', 'search', 'album', 'artist_page') THEN 1 ELSE 0 END AS intentional
  FROM stream_events s JOIN m ON s.track_id = m.track_id
  WHERE s.stream_timestamp IS NOT NULL),
fans AS (
  SELECT artist_id, listener_id,
         count(*) FILTER (WHERE period = 'prior') AS prior_plays,
         count(*) FILTER (WHERE period = 'recent') AS recent_plays,
         coalesce(sum(intentional) FILTER (WHERE period = 'prior'), 0) AS prior_intentional,
         coalesce(sum(intentional) FILTER (WHERE period = 'recent'), 0) AS recent_intentional
  FROM plays WHERE period IS NOT NULL GROUP BY 1, 2),
per_artist AS (
  SELECT artist_id, sum(prior_plays)::BIGINT AS prior_plays, sum(recent_plays)::BIGINT AS recent_plays,
         sum(prior_intentional) AS prior_intentional, sum(recent_intentional) AS recent_intentional,
         count(*) FILTER (WHERE listener_id IS NOT NULL AND trim(listener_id, ' ') <> '' AND prior_plays > 0)::BIGINT AS prior_listeners,
         count(*) FILTER (WHERE listener_id IS NOT NULL AND trim(listener_id, ' ') <> '' AND recent_plays > 0)::BIGINT AS recent_listeners,
         count(*) FILTER (WHERE listener_id IS NOT NULL AND trim(listener_id, ' ') <> '' AND prior_plays > 0 AND recent_plays > 0) AS retained
  FROM fans GROUP BY 1),
actions AS (
  SELECT m.artist_id,
         count(*) FILTER (WHERE date_trunc('month', e.event_timestamp) BETWEEN DATE '2026-02-01' AND DATE '2026-04-01') AS prior_eng,
         count(*) FILTER (WHERE date_trunc('month', e.event_timestamp) BETWEEN DATE '2026-05-01' AND DATE '2026-07-01') AS recent_eng
  FROM engagement_events e JOIN m ON e.track_id = m.track_id
  WHERE e.event_timestamp IS NOT NULL AND lower(trim(e.event_type, ' ')) IN ('save', 'share', 'playlist_add')
  GROUP BY 1),
spend AS (
  SELECT trim(artist_id, ' ') AS artist_id, sum(spend)::DECIMAL(38, 2) AS recent_campaign_spend
  FROM marketing_campaigns
  WHERE start_date IS NOT NULL AND date_trunc('month', start_date) BETWEEN DATE '2026-05-01' AND DATE '2026-07-01'
  GROUP BY 1),
names AS (
  SELECT trim(artist_id, ' ') AS artist_id,
         min(array_to_string(list_transform(
           regexp_extract_all(lower(trim(artist_name, ' ')), '[^\t\n\x0B\f\r !-&(-/:-<>-@\[-_{-~]+|[\t\n\x0B\f\r !-&(-/:-<>-@\[-_{-~]'),
           lambda p: upper(left(p, 1)) || substr(p, 2)), '')) AS artist_name,
         min(CASE
               WHEN lower(trim(genre, ' ')) IN ('indie pop', 'synthpop', 'pop', 'latin pop', 'dance pop', 'jazz pop') THEN 'Pop'
               WHEN lower(trim(genre, ' ')) IN ('alternative r&b', 'neo-soul') THEN 'R&B'
               WHEN lower(trim(genre, ' ')) IN ('hip-hop', 'alternative hip-hop') THEN 'Hip-Hop'
               WHEN lower(trim(genre, ' ')) IN ('alternative', 'indie rock', 'pop punk') THEN 'Rock'
               WHEN lower(trim(genre, ' ')) IN ('folk', 'singer-songwriter') THEN 'Folk'
               WHEN lower(trim(genre, ' ')) = 'country' THEN 'Country'
               WHEN lower(trim(genre, ' ')) = 'electronic' THEN 'Electronic'
               WHEN lower(trim(genre, ' ')) = 'afrobeats' THEN 'World'
               ELSE 'Other'
             END) AS genre_group
  FROM artists WHERE artist_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT p.*, coalesce(a.prior_eng, 0) AS prior_eng, coalesce(a.recent_eng, 0) AS recent_eng,
         s.recent_campaign_spend, n.artist_name, n.genre_group,
         CASE WHEN p.prior_plays > 0 THEN coalesce(a.prior_eng, 0)::DOUBLE / p.prior_plays END AS prior_rate,
         CASE WHEN p.recent_plays > 0 THEN coalesce(a.recent_eng, 0)::DOUBLE / p.recent_plays END AS recent_rate,
         CASE WHEN p.prior_plays > 0 THEN p.prior_intentional::DOUBLE / p.prior_plays END AS prior_int,
         CASE WHEN p.recent_plays > 0 THEN p.recent_intentional::DOUBLE / p.recent_plays END AS recent_int
  FROM per_artist p LEFT JOIN actions a ON a.artist_id = p.artist_id
       LEFT JOIN spend s ON s.artist_id = p.artist_id LEFT JOIN names n ON n.artist_id = p.artist_id)
SELECT artist_id, artist_name, genre_group, prior_plays, recent_plays,
       CASE WHEN prior_plays > 0 THEN (recent_plays - prior_plays)::DOUBLE / prior_plays END AS play_growth,
       prior_listeners, recent_listeners,
       CASE WHEN recent_listeners > 0 THEN retained::DOUBLE / recent_listeners END AS returning_listener_share,
       CASE WHEN prior_listeners > 0 THEN prior_plays::DOUBLE / prior_listeners END AS prior_plays_per_listener,
       CASE WHEN recent_listeners > 0 THEN recent_plays::DOUBLE / recent_listeners END AS recent_plays_per_listener,
       prior_rate AS prior_engagement_rate, recent_rate AS recent_engagement_rate,
       prior_int AS prior_intentional_share, recent_int AS recent_intentional_share,
       recent_campaign_spend,
       CASE WHEN prior_plays = 0 AND recent_plays > 0 THEN 'new_audience'
            WHEN recent_plays <= prior_plays THEN 'not_growing'
            WHEN recent_rate >= prior_rate * 0.95::DOUBLE AND recent_int >= prior_int * 0.95::DOUBLE THEN 'fan_relationship'
            ELSE 'exposure' END AS growth_driver
FROM r
