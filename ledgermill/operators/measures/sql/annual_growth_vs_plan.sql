-- uses: ledger_lines
WITH sums AS (
    SELECT costcenter_id, year,
           sum(rev_act)::DECIMAL(28, 6) AS rev_act, sum(rev_plan)::DECIMAL(28, 6) AS rev_plan
    FROM ledger_lines WHERE pl_line = 'Umsatz' GROUP BY ALL
), earlier AS (
    SELECT costcenter_id, year + 1 AS year, rev_act AS rev_act_prev_fy, rev_plan AS rev_plan_prev_fy
    FROM sums
)
SELECT costcenter_id, year, if(year > 2022, year - 1, NULL) AS prior_year,
       rev_act, rev_plan, rev_act_prev_fy, rev_plan_prev_fy,
       (coalesce(rev_act, 0) - rev_act_prev_fy)::DECIMAL(28, 6) AS rev_growth_fy,
       (coalesce(rev_plan, 0) - rev_plan_prev_fy)::DECIMAL(28, 6) AS plan_growth_fy,
       (rev_growth_fy - plan_growth_fy)::DECIMAL(28, 6) AS growth_gap,
       rev_growth_fy / nullif(abs(rev_act_prev_fy), 0) AS rev_growth_fy_pct,
       plan_growth_fy / nullif(abs(rev_plan_prev_fy), 0) AS plan_growth_fy_pct,
       growth_gap / nullif(abs(plan_growth_fy), 0) AS growth_gap_pct
FROM (SELECT DISTINCT costcenter_id, unnest([2022, 2023, 2024]) AS year FROM sums)
LEFT JOIN sums USING (costcenter_id, year) LEFT JOIN earlier USING (costcenter_id, year)
