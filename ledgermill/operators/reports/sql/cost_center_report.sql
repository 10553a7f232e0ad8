-- uses: ledger_lines
WITH costs AS (
    SELECT year, (2 - grouping(area) - grouping(costcenter_name))::INT AS depth, area,
           costcenter_name, sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0"
    FROM ledger_lines WHERE pl_line = 'OpEx' GROUP BY year, ROLLUP (area, costcenter_name)
), owners AS (
    SELECT area AS owned_area, costcenter_name AS owned_name,
           if(count(DISTINCT cost_owner_id) = 1, max(cost_owner_id), NULL) AS cost_owner
    FROM cost_centers GROUP BY ROLLUP (area, costcenter_name)
)
SELECT year, depth, area, costcenter_name, cost_owner,
       abs(opex_act) AS opex_act_abs, abs(opex_plan) AS opex_plan_abs,
       (opex_act - coalesce(opex_plan, 0))::DECIMAL(28, 6) AS opex_var,
       opex_var / nullif(opex_plan_abs, 0) AS opex_var_pct,
       abs(staff_act) / nullif(opex_act_abs, 0) AS staff_intensity,
       abs(nonstaff_act) / nullif(opex_act_abs, 0) AS nonstaff_intensity
FROM costs JOIN owners
  ON area IS NOT DISTINCT FROM owned_area AND costcenter_name IS NOT DISTINCT FROM owned_name
