-- uses: baseline_spend
SELECT person, margin, lasting_share, remaining_months,
       30 * greatest(no_influence_avg_daily_spend, 0) AS monthly_spend,
       margin * monthly_spend * remaining_months AS lifetime_value
FROM baseline_spend JOIN member_economics USING (person)
WHERE estimate_id IN (SELECT max(estimate_id) FROM member_economics GROUP BY person)
  AND isfinite(margin + lasting_share + remaining_months)
  AND margin BETWEEN 0 AND 1 AND lasting_share BETWEEN 0 AND 1 AND remaining_months >= 0
