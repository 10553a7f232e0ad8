-- uses: ledger_lines, calendar_months
WITH cells AS (
    SELECT year AS posted_year, month AS posted_month,
           (2 - grouping(area) - grouping(costcenter_name))::INT AS depth, area, costcenter_name,
           sum(COLUMNS('^(opex|staff|nonstaff)_.*')) AS "\0"
    FROM ledger_lines WHERE pl_line = 'OpEx' GROUP BY year, month, ROLLUP (area, costcenter_name)
), so_far AS (
    SELECT year, month, depth, area, costcenter_name,
           sum(if(posted_year = year AND posted_month <= month, COLUMNS('.*_(act|plan)$'), NULL))
               ::DECIMAL(28, 6) AS "\0"
    FROM cells, calendar_months GROUP BY year, month, depth, area, costcenter_name
)
SELECT year, month, depth, area, costcenter_name,
       abs(opex_act) AS opex_act_ytd_abs, abs(opex_plan) AS opex_plan_ytd_abs,
       coalesce(opex_act - opex_plan, opex_act, -opex_plan)::DECIMAL(28, 6) AS opex_var_ytd,
       opex_var_ytd / nullif(opex_plan_ytd_abs, 0) AS opex_var_ytd_pct,
       abs(staff_act) / nullif(opex_act_ytd_abs, 0) AS staff_intensity,
       abs(nonstaff_act) / nullif(opex_act_ytd_abs, 0) AS nonstaff_intensity,
       lag(staff_intensity) OVER season AS staff_intensity_py,
       lag(nonstaff_intensity) OVER season AS nonstaff_intensity_py
FROM so_far
WINDOW season AS (PARTITION BY depth, area, costcenter_name, month ORDER BY year)
