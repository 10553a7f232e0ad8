-- uses: allocate_with_fallback, calendar_days, dim_account, dim_costcenter, dim_product
SELECT *
FROM allocate_with_fallback
JOIN calendar_days ON full_date = posting_date
JOIN dim_account USING (account_id)
JOIN dim_costcenter USING (costcenter_id)
JOIN dim_product USING (product_id)
WHERE amount IS NOT NULL AND scenario_id IN ('Ist', 'Plan')
