SELECT posting_date, nullif(voucher, '') AS voucher, nullif(account_id, '') AS account_id,
       nullif(costcenter_id, '') AS costcenter_id, amount, nullif(side, '') AS side,
       nullif(posting_text, '') AS posting_text, nullif(scenario_id, '') AS scenario_id,
       fiscal_year, fiscal_period
FROM journal
