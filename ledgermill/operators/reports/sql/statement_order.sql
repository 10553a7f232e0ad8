-- uses: signed_ledger
SELECT year, month, pl_line, account_category, account_id, scenario_id, cost_type_id,
       sum(raw_amount)::DECIMAL(28, 6) AS raw_amount,
       sum(signed_amount)::DECIMAL(28, 6) AS signed_amount, count(*) AS ledger_rows
FROM signed_ledger JOIN (SELECT account_id, account_category_sort FROM dim_account) USING (account_id)
GROUP BY year, month, pl_line, account_category, account_id, scenario_id, cost_type_id
ORDER BY year, month, min(pl_sort), min(account_category_sort), account_id, min(scenario_order),
         min(cost_type_order)
