-- uses: ledger_lines
WITH revenue AS (
    SELECT year, month, sum(rev_act) AS x FROM ledger_lines GROUP BY ALL HAVING x IS NOT NULL
), costs AS (
    SELECT account_id, costcenter_id, year, month, sum(raw_amount) AS y
    FROM ledger_lines WHERE scenario_id = 'Ist' AND sign = -1 GROUP BY ALL
)
SELECT account_id, costcenter_id, count(*)::INT AS months_used,
       regr_intercept(y, x) AS fixed_cost,
       if(count(DISTINCT y) = 1, 0, regr_slope(y, x)) AS variable_rate,
       if(count(DISTINCT y) = 1, NULL, corr(y, x) ^ 2) AS r_squared
FROM costs JOIN revenue USING (year, month)
GROUP BY account_id, costcenter_id
HAVING count(*) >= 12 AND count(DISTINCT x) > 1
