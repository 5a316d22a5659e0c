-- uses: credited_purchases, receipt_windows
-- Every purchase with the offer that averaged sendings credit and the one that single sendings do.
SELECT p.event_id, p.person, p."time", p."day", p.amount, p.offer AS averaged, min(r.offer) AS single
FROM credited_purchases p
LEFT JOIN receipt_windows r ON r.person = p.person AND p."time" BETWEEN r.viewed_hour AND r.end_hour
GROUP BY ALL
