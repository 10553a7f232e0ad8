-- uses: signed_ledger
WITH actuals AS (
    SELECT * FROM signed_ledger WHERE scenario_id = 'Ist'
), members AS (
    SELECT area, year, month, account_category, account_name,
           sum(signed_amount)::DECIMAL(28, 6) AS amount_act
    FROM actuals GROUP BY ALL
), categories AS (
    SELECT area, year, month, account_category, sum(signed_amount)::DECIMAL(28, 6) AS category_act
    FROM actuals GROUP BY ALL
)
SELECT *, abs(amount_act) / nullif(abs(category_act), 0) AS category_share
FROM members JOIN categories USING (area, year, month, account_category)
