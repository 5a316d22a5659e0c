-- uses: judged_lines
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status = 'rejected') AS rejected
FROM judged_lines
GROUP BY feed, file_name
