-- uses: ledger_lines, calendar_months
WITH so_far AS (
    SELECT m.year, m.month, account_name, coalesce(sum(ebit_act), 0) AS a, sum(ebit_plan) AS p
    FROM calendar_months AS m
    LEFT JOIN ledger_lines AS line ON line.year = m.year AND line.month <= m.month
    GROUP BY ALL
)
SELECT year, month, count(*) FILTER (p <> 0 AND abs(a - p) * 40 > abs(p)) AS accounts_out,
       (SELECT count(DISTINCT account_name) FROM accounts) AS accounts_total
FROM so_far
GROUP BY year, month
