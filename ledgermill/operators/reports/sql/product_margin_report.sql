-- uses: ledger_lines
WITH rates AS (
    SELECT product_id, product_name, margin_class, year,
           sum(rev_act)::DECIMAL(28, 6) AS rev_act, sum(cm_act)::DECIMAL(28, 6) AS cm_act,
           sum(cm_act) / nullif(abs(sum(rev_act)), 0) AS cm_margin_act,
           sum(cm_plan) / nullif(abs(sum(rev_plan)), 0) AS cm_margin_plan
    FROM ledger_lines GROUP BY ALL
), earlier AS (
    SELECT product_id, year + 1 AS year, cm_margin_act AS cm_margin_py FROM rates
)
SELECT *,
       coalesce(cm_margin_act - cm_margin_plan, cm_margin_act, -cm_margin_plan) * 100
           AS cm_margin_var_pp,
       coalesce(cm_margin_act - cm_margin_py, cm_margin_act, -cm_margin_py) * 100
           AS cm_margin_var_py_pp,
       cm_act / nullif(sum(cm_act) OVER (PARTITION BY year), 0) AS cm_share
FROM rates LEFT JOIN earlier USING (product_id, year)
