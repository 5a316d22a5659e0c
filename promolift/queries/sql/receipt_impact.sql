-- uses: twice_credited_purchases
WITH credited_purchases AS (SELECT *, single AS offer FROM twice_credited_purchases)
SELECT * FROM {offer_impact given credited_purchases}
