-- Each delivered line after the first, with its fields and the reason to reject it, if any.
WITH records AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS record FROM journal_csv WHERE line_no <> 1
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS f
    FROM records
)
SELECT *, CASE
    WHEN record = '' THEN 'blank'
    WHEN NOT regexp_full_match(record || ',', '(("([^"]|"")*"|[^",\r\n]*),){10}') THEN 'shape'
    WHEN list_contains(f, '') THEN 'missing'
    WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d') OR f[1] < '0001'
        OR try_cast(f[1] AS DATE) IS NULL THEN 'date'
    WHEN NOT regexp_full_match(f[5], '-?\d{1,16}(\.\d\d?)?') THEN 'amount'
    WHEN NOT regexp_full_match(f[9] || '/' || f[10], '\d{1,4}/\d{1,4}') THEN 'period'
    WHEN length(f[2]) > 20 OR length(f[3]) > 4 OR length(f[4]) > 10 OR length(f[6]) > 1
        OR length(f[7]) > 200 OR length(f[8]) > 10 THEN 'too_long'
END AS reason
FROM split
