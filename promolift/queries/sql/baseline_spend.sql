-- uses: exact_runs
SELECT person, count(*) AS runs, sum(r.total_spend)::DOUBLE AS total_spend, sum(r."days")::BIGINT AS "days",
       sum(r.total_spend)::DOUBLE / sum(r."days")::DOUBLE AS no_influence_avg_daily_spend
FROM exact_runs r
WHERE offer IS NULL
GROUP BY person
