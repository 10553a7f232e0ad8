-- uses: ytd_ratios, cost_mix
WITH rates AS (
    SELECT area, year, month, cm_act / nullif(abs(rev_act), 0) AS cm_margin_act FROM area_months
), earlier AS (
    SELECT area, year + 1 AS year, month, ebit_margin_act_ytd AS ebit_margin_py_ytd,
           gross_margin_act_ytd AS gross_margin_py_ytd, opex_ratio_act_ytd AS opex_ratio_py_ytd,
           staff_intensity AS staff_intensity_py, nonstaff_intensity AS nonstaff_intensity_py,
           cm_margin_act AS cm_margin_py
    FROM rates JOIN ytd_ratios USING (area, year, month) JOIN cost_mix USING (area, year, month)
)
SELECT area, year, month, ebit_margin_py_ytd, gross_margin_py_ytd, opex_ratio_py_ytd,
       staff_intensity_py, nonstaff_intensity_py, cm_margin_act, cm_margin_py,
       coalesce(cm_margin_act - cm_margin_py, cm_margin_act, -cm_margin_py) * 100
           AS cm_margin_var_py_pp
FROM rates LEFT JOIN earlier USING (area, year, month)
