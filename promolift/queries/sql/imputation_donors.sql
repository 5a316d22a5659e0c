-- uses: receiver_profiles, donor_profiles
-- Brute force: every gap against every donor, ranked by a whole number so that equal distances tie.
WITH gaps AS (
    SELECT *, unnest(['gender', 'age', 'income']) AS feature, unnest([gender, age, income]) AS held
    FROM receiver_profiles
), gifts AS (
    SELECT *, unnest(['gender', 'age', 'income']) AS feature, unnest([gender, age, income]) AS held
    FROM donor_profiles
), pairs AS (
    SELECT r.id, r.feature, d.id AS donor_id, d.held AS donor_value,
           r.gender - d.gender AS dg, r.age - d.age AS da, r.income - d.income AS di,
           (r.joined_on - d.joined_on)::DOUBLE AS dd,
           12 / (1 + (dg IS NOT NULL)::INT + (da IS NOT NULL)::INT + (di IS NOT NULL)::INT)
               * (900 * (coalesce(dg * dg, 0) + coalesce(da * da, 0) + coalesce(di * di, 0)) + dd * dd) AS gap
    FROM gaps r JOIN gifts d USING (feature)
    WHERE r.held IS NULL AND d.held IS NOT NULL
), nearest AS (
    SELECT id, feature, min({gap: gap, id: donor_id, held: donor_value}, 5) AS donors FROM pairs GROUP BY id, feature
)
SELECT id, feature, donor_rank::INT AS donor_rank, donor.id AS donor_id, sqrt(donor.gap / 2700) AS distance,
       donor.held AS donor_value
FROM (SELECT id, feature, unnest(donors) AS donor, generate_subscripts(donors, 1) AS donor_rank FROM nearest)
