-- uses: ledger_lines, calendar_months
WITH grid AS (
    SELECT costcenter_id, year, month
    FROM (SELECT DISTINCT costcenter_id FROM ledger_lines) CROSS JOIN calendar_months
), sums AS (
    SELECT grid.costcenter_id, grid.year, grid.month,
           sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0_ytd"
    FROM grid LEFT JOIN ledger_lines AS line
      ON line.costcenter_id = grid.costcenter_id AND line.year = grid.year
     AND line.month <= grid.month
    GROUP BY grid.costcenter_id, grid.year, grid.month
)
SELECT costcenter_id, year, month, rev_act_ytd, rev_plan_ytd, cogs_act_ytd, cogs_plan_ytd,
       gross_act_ytd, gross_plan_ytd, opex_act_ytd, opex_plan_ytd, staff_act_ytd, staff_plan_ytd,
       nonstaff_act_ytd, nonstaff_plan_ytd, ebit_act_ytd, ebit_plan_ytd
FROM sums
