-- uses: typed_searches
SELECT lon, lat, count(*) AS searches, count(*) FILTER (is_arrest) AS arrests
FROM typed_searches
WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL
