-- uses: offer_impact, merged_impact
SELECT 'saved' AS phase, * FROM offer_impact
UNION ALL
SELECT 'refreshed', * FROM merged_impact
