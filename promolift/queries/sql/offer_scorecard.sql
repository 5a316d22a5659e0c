-- uses: influence_hours, credited_purchases, cap_impact_outliers
SELECT offer, coalesce(recipients, 0) AS recipients, coalesce(purchases, 0) AS purchases,
       coalesce(revenue, 0)::DOUBLE AS revenue, coalesce(runs, 0) AS runs, mean_lift, median_lift, success_rate
FROM (SELECT id AS offer FROM portfolio)
LEFT JOIN (SELECT offer, count(received) AS recipients FROM influence_hours GROUP BY offer) USING (offer)
LEFT JOIN (
    SELECT offer, count(*) AS purchases, sum(amount) AS revenue FROM credited_purchases GROUP BY offer
) USING (offer)
LEFT JOIN (
    SELECT offer, count(lift) AS runs, avg(lift) AS mean_lift, median(lift) AS median_lift,
           avg((lift > 1.25 + 1e-9)::INT) AS success_rate
    FROM cap_impact_outliers
    GROUP BY offer
) USING (offer)
