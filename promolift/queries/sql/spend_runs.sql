-- uses: exact_runs
SELECT person, run, offer, purchases, total_spend::DOUBLE AS total_spend, last_day, "days",
       total_spend::DOUBLE / "days" AS avg_daily_spend
FROM exact_runs
