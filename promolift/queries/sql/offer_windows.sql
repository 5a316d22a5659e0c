-- uses: influence_hours
SELECT person, offer, received / 24 AS time_received, viewed / 24 AS time_viewed, completed / 24 AS time_completed,
       duration, ended / 24 AS end_of_influence
FROM influence_hours
