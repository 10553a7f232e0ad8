-- uses: ledger_entries
SELECT row_number() OVER (
           ORDER BY posting_date, account_id, costcenter_id, scenario_id, product_id, voucher, amount
       ) AS journal_key,
       date_key, account_key, costcenter_key, product_key,
       if(cost_type_id = 'variabel', 1, 2) AS cost_type_key,
       if(scenario_id = 'Plan', 1, 2) AS scenario_key,
       amount, 'EUR' AS currency, year, month, year_month
FROM ledger_entries
