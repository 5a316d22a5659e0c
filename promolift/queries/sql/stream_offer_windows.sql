-- uses: offer_windows
SELECT * FROM offer_windows
