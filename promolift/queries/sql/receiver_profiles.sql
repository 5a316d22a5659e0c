-- uses: donor_profiles
SELECT * FROM donor_profiles
