-- Frequency of each raw genre spelling.
SELECT genre, count(*)::BIGINT AS artist_count
FROM artists GROUP BY genre ORDER BY genre ASC NULLS LAST
