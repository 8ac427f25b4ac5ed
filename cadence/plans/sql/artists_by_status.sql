-- Frequency of each raw status, most common first.
SELECT artist_status, count(*)::BIGINT AS artist_count
FROM artists GROUP BY artist_status
ORDER BY artist_count DESC, artist_status ASC NULLS LAST
