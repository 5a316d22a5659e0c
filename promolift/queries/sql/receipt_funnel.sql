-- uses: receipt_windows
SELECT offer, received_hour, count(*) AS receipts, count(viewed_hour) AS viewed, count(completed_hour) AS completed,
       count(*) FILTER (viewed_hour <= completed_hour) AS completed_after_view,
       count(viewed_hour) / count(*) AS view_rate, count(completed_hour) / count(*) AS completion_rate,
       median(viewed_hour - received_hour) AS median_hours_to_view
FROM receipt_windows
GROUP BY offer, received_hour
