-- uses: journal_upsert, dim_account
-- The ledger rows of the journal after its corrections.
SELECT year(posting_date)::INT AS year, month(posting_date)::INT AS month, account_id, account_key,
       costcenter_id, scenario_id, amount::DECIMAL(28, 2) * coalesce(weight, 1.0) AS raw_amount,
       if(sign = 1, raw_amount, -raw_amount) AS signed_amount
FROM journal_upsert
JOIN dim_account USING (account_id) JOIN cost_centers USING (costcenter_id)
LEFT JOIN product_weights USING (account_id)
WHERE amount IS NOT NULL AND year BETWEEN 2022 AND 2024 AND scenario_id IN ('Ist', 'Plan')
  AND coalesce(product_id, 'PRD-900') IN (SELECT product_id FROM products)
