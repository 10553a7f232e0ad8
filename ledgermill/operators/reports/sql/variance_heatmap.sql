-- uses: ledger_lines
WITH cells AS (
    SELECT year, account_name, month, unnest(['absolute', 'relative']) AS view_mode,
           unnest([
               (sum(ebit_act) - coalesce(sum(ebit_plan), 0))::DOUBLE,
               (sum(ebit_act) - sum(ebit_plan)) / nullif(abs(sum(ebit_plan)), 0)
           ]) AS gap
    FROM ledger_lines GROUP BY year, account_name, month
)
SELECT year, account_name, view_mode,
       max(gap) FILTER (month = 1) AS m01, max(gap) FILTER (month = 2) AS m02,
       max(gap) FILTER (month = 3) AS m03, max(gap) FILTER (month = 4) AS m04,
       max(gap) FILTER (month = 5) AS m05, max(gap) FILTER (month = 6) AS m06,
       max(gap) FILTER (month = 7) AS m07, max(gap) FILTER (month = 8) AS m08,
       max(gap) FILTER (month = 9) AS m09, max(gap) FILTER (month = 10) AS m10,
       max(gap) FILTER (month = 11) AS m11, max(gap) FILTER (month = 12) AS m12
FROM cells
GROUP BY ALL
