-- uses: impact_values
WITH finite AS (
    SELECT measure, "after" AS centre FROM impact_values WHERE isfinite("after")
), grid AS (
    SELECT *, low - 3 * h + (point_no - 1) * (high - low + 6 * h) / 99 AS x
    FROM (
        SELECT measure, min(centre) AS low, max(centre) AS high, stddev_samp(centre) * pow(count(*), -0.2) AS h
        FROM finite
        GROUP BY measure
        HAVING low < high
    ), (SELECT unnest(range(1, 101))::INT AS point_no)
)
SELECT measure, point_no, x, avg(exp(-pow((x - centre) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN finite USING (measure)
GROUP BY measure, point_no, x
