SELECT voucher, posting_date, account_id, costcenter_id, amount,
       quantile_disc(amount, 0.5) OVER peers AS median_amount, count(*) OVER peers AS group_rows
FROM journal
WHERE scenario_id = 'Ist' AND amount > 0 AND account_id IS NOT NULL AND costcenter_id IS NOT NULL
WINDOW peers AS (PARTITION BY account_id, costcenter_id)
QUALIFY group_rows >= 12 AND amount > 20 * median_amount
