-- uses: offer_events, offer_durations, credited_purchases
-- Brute force: every member in every sending, whether they bought or not.
WITH sent AS (
    SELECT DISTINCT person, offer, "time" // 24 AS send_day
    FROM offer_events
    WHERE event = 'offer received' AND person IN (SELECT id FROM member_profiles)
), sendings AS (
    SELECT DISTINCT offer, send_day, duration FROM sent JOIN offer_durations USING (offer) WHERE duration IS NOT NULL
), spends AS (
    SELECT s.offer, s.send_day, m.id AS person, coalesce(sum(p.amount), 0)::DOUBLE AS spend
    FROM sendings s CROSS JOIN member_profiles m
    LEFT JOIN credited_purchases p
      ON p.person = m.id AND p."time" BETWEEN 24 * s.send_day AND 24 * (s.send_day + s.duration) + 1e-9
    GROUP BY ALL
), capped AS (
    SELECT offer, send_day, least(spend, quantile_cont(spend, 0.98) OVER (PARTITION BY offer, send_day)) AS spend,
           EXISTS (FROM sent WHERE (person, send_day, offer) = (s.person, s.send_day, s.offer)) AS is_recipient,
           NOT EXISTS (FROM sent WHERE (person, send_day) = (s.person, s.send_day)) AS is_control
    FROM spends s
)
SELECT offer, send_day, count(*) FILTER (is_recipient) AS recipients, count(*) FILTER (is_control) AS controls,
       avg(spend) FILTER (is_recipient) AS recipient_spend, avg(spend) FILTER (is_control) AS control_spend,
       recipient_spend - control_spend AS extra_spend,
       sqrt(var_samp(spend) FILTER (is_recipient) / recipients + var_samp(spend) FILTER (is_control) / controls)
           AS standard_error
FROM capped
GROUP BY offer, send_day
