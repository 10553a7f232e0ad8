-- uses: judged_lines
SELECT file_name, count(line_no) - count(reason) AS accepted, count(reason) AS rejected,
       coalesce(sum(try_cast(f[5] AS DECIMAL(18, 2))) FILTER (reason IS NULL), 0)::DECIMAL(28, 2)
           AS amount,
       count(reason) = 0 AS is_clean
FROM (SELECT DISTINCT file_name FROM journal_csv) LEFT JOIN judged_lines USING (file_name)
GROUP BY file_name
