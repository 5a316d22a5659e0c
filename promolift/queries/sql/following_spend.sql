-- uses: receipt_windows, credited_purchases
-- What the person spent between each receipt and its expiry.
SELECT r.person, r.offer, r.received_hour, coalesce(sum(p.amount), 0)::DOUBLE AS spend
FROM receipt_windows r
LEFT JOIN credited_purchases p ON p.person = r.person AND p."time" BETWEEN r.received_hour AND r.expiry_hour + 1e-9
GROUP BY ALL
