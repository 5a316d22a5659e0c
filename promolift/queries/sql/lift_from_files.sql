-- uses: imported_log, import_portfolio
WITH transcript AS (SELECT * FROM imported_log), portfolio AS (SELECT * FROM import_portfolio)
SELECT * FROM {offer_impact given transcript, portfolio}
