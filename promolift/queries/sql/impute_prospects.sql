WITH receiver_profiles AS (
    WITH member_profiles AS (SELECT * FROM prospects)
    SELECT * FROM {donor_profiles given member_profiles}
)
SELECT * FROM {clean_profiles given receiver_profiles}
