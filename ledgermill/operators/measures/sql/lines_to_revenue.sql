-- uses: ledger_lines
WITH per_line AS (
    SELECT area, year, pl_line, sum(signed_amount)::DECIMAL(28, 6) AS amount_act
    FROM ledger_lines WHERE scenario_id = 'Ist' GROUP BY ALL
), per_year AS (
    SELECT area, year,
           sum(rev_act)::DECIMAL(28, 6) AS rev_act, sum(opex_act)::DECIMAL(28, 6) AS opex_act
    FROM ledger_lines GROUP BY ALL
)
SELECT *, abs(amount_act) / nullif(abs(rev_act), 0) AS share_of_revenue
FROM per_line JOIN per_year USING (area, year)
