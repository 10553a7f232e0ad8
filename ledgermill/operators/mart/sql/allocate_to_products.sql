SELECT voucher, posting_date, account_id, costcenter_id, scenario_id, product_id,
       'variabel' AS cost_type_id, weight,
       (amount::DECIMAL(28, 2) * weight)::DECIMAL(18, 6) AS amount
FROM journal JOIN product_weights USING (account_id)
