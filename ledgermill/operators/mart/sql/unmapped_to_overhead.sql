SELECT voucher, posting_date, account_id, costcenter_id, scenario_id, 'PRD-900' AS product_id,
       'fix' AS cost_type_id, 1::DECIMAL(5, 4) AS weight, amount::DECIMAL(18, 6) AS amount
FROM journal ANTI JOIN product_weights USING (account_id)
