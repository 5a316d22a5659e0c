SELECT id AS offer, max(duration) FILTER (NOT isnan(duration)) AS duration
FROM portfolio
GROUP BY id
