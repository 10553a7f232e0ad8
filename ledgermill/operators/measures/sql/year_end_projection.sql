-- uses: ledger_lines
WITH cutoff AS (
    SELECT year(max(full_date))::INT AS year, month(max(full_date))::INT AS cutoff_month
    FROM ledger_lines WHERE scenario_id = 'Ist'
)
SELECT area, pl_line, year, cutoff_month,
       coalesce(sum(ebit_act), 0)::DECIMAL(28, 6) AS act_ytd,
       coalesce(sum(ebit_plan) FILTER (month > cutoff_month), 0)::DECIMAL(28, 6) AS plan_rest,
       coalesce(sum(ebit_plan), 0)::DECIMAL(28, 6) AS plan_fy,
       (act_ytd + plan_rest)::DECIMAL(28, 6) AS projection,
       (projection - plan_fy)::DECIMAL(28, 6) AS gap
FROM ledger_lines JOIN cutoff USING (year)
GROUP BY area, pl_line, year, cutoff_month
