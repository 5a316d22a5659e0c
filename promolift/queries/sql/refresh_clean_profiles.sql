-- uses: clean_profiles, upsert_profiles
WITH member_profiles AS (SELECT * FROM upsert_profiles)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added'
            WHEN n.id IS NULL THEN 'removed'
            WHEN greatest(abs(n.gender - o.gender), abs(n.age - o.age), abs(n.income - o.income),
                          abs(n.months_since_join - o.months_since_join)) > 1e-6
              OR [n.gender IS NULL, n.age IS NULL, n.income IS NULL]
                 <> [o.gender IS NULL, o.age IS NULL, o.income IS NULL]
            THEN 'changed'
            ELSE 'same' END AS status,
       n.gender, n.age, n.income, n.months_since_join
FROM clean_profiles o FULL JOIN {clean_profiles given member_profiles} n ON n.id = o.id
