-- uses: position_fixes
SELECT state, median(lat) AS state_lat, median(lng) AS state_lng
FROM position_fixes
WHERE state IS NOT NULL
GROUP BY state
