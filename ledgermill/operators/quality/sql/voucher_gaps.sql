WITH parsed AS (
    SELECT voucher, regexp_replace(voucher, '[^0-9]*\z', '') AS stem,
           rtrim(stem, '0123456789') AS series, substr(stem, length(series) + 1) AS digits,
           if(length(ltrim(digits, '0')) <= 18, try_cast(digits AS BIGINT), NULL) AS number
    FROM journal WHERE voucher IS NOT NULL
)
SELECT series, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing, number - first_missing AS missing
FROM (SELECT DISTINCT series, number FROM parsed WHERE number IS NOT NULL)
QUALIFY missing > 0
UNION ALL BY NAME
SELECT DISTINCT voucher AS unnumbered_voucher FROM parsed WHERE number IS NULL
