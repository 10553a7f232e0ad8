-- uses: signed_ledger, corrected_ledger
WITH first_load AS (
    SELECT year, month, account_id, costcenter_id, scenario_id,
           sum(signed_amount)::DECIMAL(28, 6) AS amount_before
    FROM signed_ledger GROUP BY ALL
), second_load AS (
    SELECT year, month, account_id, costcenter_id, scenario_id,
           sum(signed_amount)::DECIMAL(28, 6) AS amount_after
    FROM corrected_ledger GROUP BY ALL
)
SELECT *, (coalesce(amount_after, 0) - coalesce(amount_before, 0))::DECIMAL(28, 6) AS amount_change
FROM first_load FULL JOIN second_load USING (year, month, account_id, costcenter_id, scenario_id)
WHERE amount_change <> 0
