SELECT id, revision, id NOT IN (SELECT id FROM member_profiles) AS is_new, gender, age, income, became_member_on
FROM (SELECT * FROM member_profiles UNION ALL BY NAME SELECT * FROM profile_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC NULLS LAST) = 1
