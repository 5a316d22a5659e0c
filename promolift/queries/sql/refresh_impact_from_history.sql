-- uses: refresh_impact_incremental
SELECT * FROM refresh_impact_incremental
