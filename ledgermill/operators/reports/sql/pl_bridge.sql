-- uses: ledger_lines
WITH steps AS (
    SELECT area, year, unnest([1, 2, 3, 4]) AS step_no,
           unnest(['Umsatz', 'COGS', 'OpEx', 'EBIT']) AS step_name,
           unnest([sum(rev_act), sum(cogs_act), sum(opex_act), sum(ebit_act)]) AS total
    FROM ledger_lines WHERE scenario_id = 'Ist' GROUP BY area, year
)
SELECT area, year, step_no, step_name, coalesce(total, 0)::DECIMAL(28, 6) AS amount,
       if(step_no = 4, 0, coalesce(sum(total) OVER earlier, 0))::DECIMAL(28, 6) AS start_value,
       (start_value + amount)::DECIMAL(28, 6) AS end_value
FROM steps
WINDOW earlier AS (
    PARTITION BY area, year ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
