WITH counted AS (
    SELECT count(*) AS row_count,
           count(*) FILTER (p.id IS NULL) AS id,
           count(*) FILTER (p.gender IS NULL OR p.gender = 'None') AS gender,
           count(*) FILTER (p.age IS NULL OR p.age = 118) AS age,
           count(*) FILTER (p.income IS NULL OR isnan(p.income)) AS income,
           count(*) FILTER (p.became_member_on IS NULL) AS became_member_on
    FROM member_profiles p
)
SELECT column_name, row_count, missing, 100 * missing / nullif(row_count, 0) AS missing_pct
FROM counted UNPIVOT (missing FOR column_name IN (id, gender, age, income, became_member_on))
