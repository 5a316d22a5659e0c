SELECT kind, term, count(DISTINCT id) AS offers,
       (row_number() OVER (PARTITION BY kind ORDER BY count(DISTINCT id) DESC, term))::INT AS term_rank
FROM (
    SELECT id, 'channel' AS kind, unnest(channels) AS term FROM portfolio
    UNION ALL
    SELECT id, 'offer_type', offer_type FROM portfolio
)
WHERE term IS NOT NULL
GROUP BY kind, term
