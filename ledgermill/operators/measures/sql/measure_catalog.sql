-- uses: area_months, single_cost_owner
WITH sums AS (
    SELECT area, year, quarter, sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0"
    FROM ledger_lines GROUP BY area, year, quarter
)
SELECT q.area, q.year, q.quarter, q.rev_act, q.rev_plan,
       (coalesce(q.rev_act, 0) - q_py.rev_act) / nullif(abs(q_py.rev_act), 0) AS rev_yoy,
       q.gross_act, q.opex_act,
       (q.opex_act - q.opex_plan) / nullif(abs(q.opex_plan), 0) AS opex_var_pct,
       q.ebit_act, q.ebit_plan,
       (q.ebit_act - coalesce(q.ebit_plan, 0))::DECIMAL(28, 6) AS ebit_var, y.ebit_act_ytd,
       coalesce(y.ebit_act_ytd - y.ebit_plan_ytd, y.ebit_act_ytd, -y.ebit_plan_ytd)::DECIMAL(28, 6)
           AS ebit_var_ytd,
       december.ebit_plan_ytd AS ebit_plan_fy,
       y.gross_act_ytd / nullif(abs(y.rev_act_ytd), 0) AS gross_margin_act_ytd,
       y.ebit_act_ytd / nullif(abs(y.rev_act_ytd), 0) AS ebit_margin_act_ytd,
       y_py.ebit_act_ytd / nullif(abs(y_py.rev_act_ytd), 0) AS ebit_margin_py_ytd,
       q.cm_act / nullif(abs(q.rev_act), 0) AS cm_margin_act,
       abs(y.staff_act_ytd) / nullif(abs(y.opex_act_ytd), 0) AS staff_intensity,
       abs(y.opex_act_ytd) / nullif(gross_margin_act_ytd, 0) AS break_even_act,
       (y.rev_act_ytd - coalesce(break_even_act, 0)) / nullif(y.rev_act_ytd, 0) AS safety_act,
       owner.cost_owner
FROM sums AS q
JOIN area_months AS y ON (y.area, y.year, y.month) = (q.area, q.year, q.quarter * 3)
JOIN area_months AS december ON (december.area, december.year, december.month) = (q.area, q.year, 12)
JOIN single_cost_owner AS owner ON owner.area = q.area
LEFT JOIN sums AS q_py ON (q_py.area, q_py.year + 1, q_py.quarter) = (q.area, q.year, q.quarter)
LEFT JOIN area_months AS y_py ON (y_py.area, y_py.year + 1, y_py.month) = (y.area, y.year, y.month)
