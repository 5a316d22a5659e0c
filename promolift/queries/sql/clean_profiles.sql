-- uses: receiver_profiles, imputation_donors
SELECT id, coalesce(p.gender, round_even(f.gender, 0)) AS gender, coalesce(p.age, f.age) AS age,
       coalesce(p.income, f.income) AS income, months_since_join
FROM receiver_profiles p
LEFT JOIN (
    SELECT id, avg(donor_value) FILTER (feature = 'gender') AS gender, avg(donor_value) FILTER (feature = 'age') AS age,
           avg(donor_value) FILTER (feature = 'income') AS income
    FROM imputation_donors
    GROUP BY id
) f USING (id)
