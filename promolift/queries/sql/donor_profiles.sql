-- uses: profile_features
SELECT * FROM profile_features WHERE joined_on IS NOT NULL
