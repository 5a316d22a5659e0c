-- uses: impact_values
WITH finite AS (
    SELECT measure, "after" AS x FROM impact_values WHERE isfinite("after")
), layout AS (
    SELECT measure, count(*) AS n, min(x) AS low, max(x) AS high,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
           if(low = high, 1, least(ceil((high - low) / (2 * iqr / cbrt(n)) - 1e-9), 50))::INT AS bins,
           (high - low) / bins AS width
    FROM finite
    GROUP BY measure
), edges AS (
    SELECT *, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high
    FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin_no FROM layout)
)
SELECT measure, bin_no, bin_low, bin_high,
       count(*) FILTER (x >= bin_low - 1e-9 AND (x < bin_high - 1e-9 OR bin_no = bins)) AS value_count,
       value_count / nullif(n * width, 0) AS density
FROM edges JOIN finite USING (measure)
GROUP BY measure, bin_no, bin_low, bin_high, n, width
