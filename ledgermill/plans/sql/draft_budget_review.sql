-- uses: signed_ledger, build_plan_journal, dim_account
WITH versions AS (
    SELECT area, year, month, pl_line, scenario_id AS version, signed_amount FROM signed_ledger
    UNION ALL
    SELECT area, fiscal_year, fiscal_period, pl_line, 'Draft',
           amount::DECIMAL(28, 2) * if(sign = 1, coalesce(weight, 1.0), -coalesce(weight, 1.0))
    FROM build_plan_journal
    JOIN dim_account USING (account_id) JOIN cost_centers USING (costcenter_id)
    LEFT JOIN product_weights USING (account_id)
    WHERE coalesce(product_id, 'PRD-900') IN (SELECT product_id FROM products)
)
SELECT area, year, month, pl_line,
       (sum(signed_amount) FILTER (version = 'Ist'))::DECIMAL(28, 6) AS amount_act,
       (sum(signed_amount) FILTER (version = 'Plan'))::DECIMAL(28, 6) AS plan_current,
       (sum(signed_amount) FILTER (version = 'Draft'))::DECIMAL(28, 6) AS plan_draft,
       coalesce(plan_draft - plan_current, plan_draft, -plan_current)::DECIMAL(28, 6) AS plan_change,
       (amount_act - coalesce(plan_draft, 0))::DECIMAL(28, 6) AS var_draft
FROM versions
GROUP BY area, year, month, pl_line
