-- uses: ledger_entries
SELECT full_date, year, quarter, quarter_name, month, month_name, month_short, year_month,
       account_id, account_name, account_category, pl_line, pl_sort, sign,
       costcenter_id, costcenter_name, area, cost_owner_id,
       product_id, product_name, product_type, margin_class,
       scenario_id, if(scenario_id = 'Plan', 'Budget', 'Ist') AS scenario_label,
       if(scenario_id = 'Plan', 1, 2) AS scenario_order,
       cost_type_id, if(cost_type_id = 'fix', 'Fixkosten', 'Variable Kosten') AS cost_type_label,
       if(cost_type_id = 'fix', 2, 1) AS cost_type_order,
       amount AS raw_amount, if(sign = 1, amount, -amount) AS signed_amount, 'EUR' AS currency
FROM ledger_entries
