SELECT id, (CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 END)::DOUBLE AS gender, nullif(age, 118)::DOUBLE AS age,
       CASE WHEN NOT isnan(income) THEN income END AS income,
       CASE WHEN became_member_on BETWEEN 10000000 AND 99999999
            THEN try_strptime(became_member_on::VARCHAR, '%Y%m%d')::DATE END AS joined_on,
       (DATE '2024-01-31' - joined_on) / 30 AS months_since_join
FROM member_profiles
