-- uses: model_table
SELECT person, run,
       CASE WHEN min(COLUMNS(* EXCLUDE (person, run))) OVER () < max(COLUMNS(* EXCLUDE (person, run))) OVER ()
            THEN (COLUMNS(* EXCLUDE (person, run)) - avg(COLUMNS(* EXCLUDE (person, run))) OVER ())
                 / stddev_pop(COLUMNS(* EXCLUDE (person, run))) OVER ()
            WHEN COLUMNS(* EXCLUDE (person, run)) IS NOT NULL THEN 0 END
FROM (SELECT * EXCLUDE (offer, lift, binary_lift) FROM model_table)
