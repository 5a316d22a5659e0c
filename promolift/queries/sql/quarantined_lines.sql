-- uses: judged_lines
SELECT feed, file_name, reason, line_text FROM judged_lines WHERE status = 'rejected'
