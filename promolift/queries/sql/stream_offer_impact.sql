-- uses: offer_impact
SELECT * FROM offer_impact
