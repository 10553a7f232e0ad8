-- uses: company_months
WITH rates AS (
    SELECT *,
           gross_act_ytd / nullif(abs(rev_act_ytd), 0) AS margin_a,
           gross_plan_ytd / nullif(abs(rev_plan_ytd), 0) AS margin_p,
           coalesce(abs(opex_act_ytd) / nullif(margin_a, 0), 0) AS needed_a,
           coalesce(abs(opex_plan_ytd) / nullif(margin_p, 0), 0) AS needed_p,
           abs(staff_act_ytd) / nullif(abs(opex_act_ytd), 0) AS staff,
           abs(nonstaff_act_ytd) / nullif(abs(opex_act_ytd), 0) AS nonstaff,
           sum(rev_act) OVER (PARTITION BY year) AS annual_a,
           sum(rev_plan) OVER (PARTITION BY year) AS annual_p
    FROM company_months
), earlier AS (
    SELECT year + 1 AS year, month, staff AS staff_py, nonstaff AS nonstaff_py,
           annual_a AS before_a, annual_p AS before_p
    FROM rates
), pairs AS (
    SELECT year, month, unnest([
        ('revenue', rev_act_ytd::DOUBLE, rev_plan_ytd::DOUBLE),
        ('gross_profit', gross_act_ytd::DOUBLE, gross_plan_ytd::DOUBLE),
        ('opex', opex_act_ytd::DOUBLE, opex_plan_ytd::DOUBLE),
        ('ebit', ebit_act_ytd::DOUBLE, ebit_plan_ytd::DOUBLE),
        ('ebit_margin', ebit_act_ytd / nullif(abs(rev_act_ytd), 0),
                        ebit_plan_ytd / nullif(abs(rev_plan_ytd), 0)),
        ('gross_margin', margin_a, margin_p),
        ('opex_ratio', abs(opex_act_ytd) / nullif(abs(rev_act_ytd), 0),
                       abs(opex_plan_ytd) / nullif(abs(rev_plan_ytd), 0)),
        ('safety', (rev_act_ytd - needed_a) / nullif(rev_act_ytd, 0),
                   (rev_plan_ytd - needed_p) / nullif(rev_plan_ytd, 0)),
        ('revenue_growth', (coalesce(annual_a, 0) - before_a) / nullif(abs(before_a), 0),
                           (coalesce(annual_p, 0) - before_p) / nullif(abs(before_p), 0)),
        ('staff_intensity', staff, staff_py),
        ('nonstaff_intensity', nonstaff, nonstaff_py)
    ]::STRUCT(kpi VARCHAR, kpi_value DOUBLE, comparison DOUBLE)[], recursive := true)
    FROM rates LEFT JOIN earlier USING (year, month)
)
SELECT *,
       coalesce(if(abs(kpi_value - comparison) < 1e-15, 0, kpi_value - comparison),
                kpi_value, if(kpi = 'gross_profit', NULL, -comparison)) AS diff,
       if(kpi IN ('revenue', 'gross_profit', 'opex', 'ebit'),
          abs(diff / nullif(comparison, 0)), abs(diff) * 100) AS magnitude,
       if(CASE WHEN kpi = 'opex' THEN coalesce(diff, 0) <= 0
               WHEN kpi LIKE '%intensity' THEN coalesce(diff, 0) >= 0
               ELSE coalesce(diff, 0) > 0 END, 'up', 'down') AS direction,
       CASE WHEN kpi LIKE '%intensity' THEN NULL
            WHEN coalesce(diff, 0) = 0 THEN 'neutral'
            WHEN (diff > 0) <> (kpi = 'opex_ratio') THEN 'good'
            ELSE 'bad' END AS status
FROM pairs
