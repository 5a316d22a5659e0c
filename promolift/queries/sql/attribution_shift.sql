-- uses: twice_credited_purchases
SELECT coalesce(averaged, '0') AS averaged_offer, coalesce(single, '0') AS receipt_offer, count(*) AS purchases,
       count(DISTINCT person) AS buyers, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM twice_credited_purchases
GROUP BY ALL
