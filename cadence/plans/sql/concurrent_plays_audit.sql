WITH usable AS (
  SELECT * FROM stream_events WHERE stream_timestamp IS NOT NULL AND ms_played >= 1000 AND trim(listener_id, ' ') <> ''),
once AS (
  SELECT listener_id, stream_timestamp, ms_played FROM usable WHERE trim(stream_id, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY listener_id, stream_id ORDER BY ms_played DESC, stream_timestamp) = 1
  UNION ALL
  SELECT listener_id, stream_timestamp, ms_played FROM (SELECT DISTINCT * FROM usable WHERE coalesce(trim(stream_id, ' '), '') = '')),
runs AS (
  SELECT row_number() OVER () AS n, listener_id, epoch_us(stream_timestamp) AS s, epoch_us(stream_timestamp) + (ms_played // 1000) * 1000000 AS e FROM once),
pairs AS (SELECT a.listener_id, a.n, a.s, b.n AS other, b.s <= a.s AND b.e > a.s AS at_start
          FROM runs a JOIN runs b ON a.listener_id = b.listener_id AND a.s < b.e AND b.s < a.e),
counted AS (SELECT listener_id, n, count(*) AS n_all, count(*) FILTER (at_start) AS at_once FROM pairs GROUP BY 1, 2)
SELECT listener_id, count(*) AS plays, count(*) FILTER (n_all > 1) AS overlapping_plays, max(at_once) AS peak_plays
FROM counted GROUP BY 1 HAVING max(n_all) > 1
