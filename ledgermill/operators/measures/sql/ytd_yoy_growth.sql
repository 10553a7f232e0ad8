-- uses: year_to_date
WITH earlier AS (
    SELECT costcenter_id, year + 1 AS year, month, rev_act_ytd AS rev_py_ytd,
           gross_act_ytd AS gross_py_ytd, ebit_act_ytd AS ebit_py_ytd
    FROM year_to_date
)
SELECT costcenter_id, year, month,
       rev_py_ytd,
       (coalesce(rev_act_ytd, 0) - rev_py_ytd) / nullif(abs(rev_py_ytd), 0) AS rev_ytd_yoy,
       gross_py_ytd,
       (coalesce(gross_act_ytd, 0) - gross_py_ytd) / nullif(abs(gross_py_ytd), 0) AS gross_ytd_yoy,
       ebit_py_ytd,
       (coalesce(ebit_act_ytd, 0) - ebit_py_ytd) / nullif(abs(ebit_py_ytd), 0) AS ebit_ytd_yoy
FROM year_to_date LEFT JOIN earlier USING (costcenter_id, year, month)
