-- Each journal row with the rules that it breaks and the number of its shares on known products.
WITH splits AS (
    SELECT used.account_id AS split_account, count(products.product_id) AS known_shares,
           list(coalesce(w.product_id, 'PRD-900')) FILTER (products.product_id IS NULL) AS unknown
    FROM (SELECT DISTINCT account_id FROM journal) AS used
    LEFT JOIN product_weights AS w USING (account_id)
    LEFT JOIN products ON products.product_id = coalesce(w.product_id, 'PRD-900')
    GROUP BY ALL
)
SELECT journal.*, known_shares,
       list_filter([
           if(year(posting_date) BETWEEN 2022 AND 2024, NULL, ['date', posting_date::VARCHAR]),
           if(account_id IN (SELECT account_id FROM accounts), NULL, ['account', account_id]),
           if(costcenter_id IN (SELECT costcenter_id FROM cost_centers), NULL,
              ['cost_center', costcenter_id]),
           if(scenario_id IN ('Ist', 'Plan'), NULL, ['scenario', scenario_id]),
           if(amount IS NOT NULL, NULL, ['amount', NULL])
       ], lambda fault: fault IS NOT NULL) AS faults,
       list_transform(coalesce(unknown, []), lambda id: ['product', id]) AS product_faults
FROM journal JOIN splits ON account_id IS NOT DISTINCT FROM split_account
