-- uses: judged_lines
SELECT try_cast(f[1] AS DATE) AS posting_date, f[2] AS voucher, f[3] AS account_id,
       f[4] AS costcenter_id, try_cast(f[5] AS DECIMAL(18, 2)) AS amount, f[6] AS side,
       f[7] AS posting_text, f[8] AS scenario_id, try_cast(f[9] AS INT) AS fiscal_year,
       try_cast(f[10] AS INT) AS fiscal_period
FROM judged_lines
WHERE reason IS NULL
