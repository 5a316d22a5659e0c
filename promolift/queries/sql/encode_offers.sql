SELECT id, reward, difficulty, CASE WHEN NOT isnan(duration) THEN duration END AS duration,
       (list_contains(channels, 'email') IS TRUE)::INT AS email,
       (list_contains(channels, 'mobile') IS TRUE)::INT AS mobile,
       (list_contains(channels, 'social') IS TRUE)::INT AS social,
       (list_contains(channels, 'web') IS TRUE)::INT AS web,
       (contains(offer_type, 'bogo') IS TRUE)::INT AS bogo,
       (contains(offer_type, 'discount') IS TRUE)::INT AS discount,
       (contains(offer_type, 'informational') IS TRUE)::INT AS informational
FROM portfolio
