-- uses: corrected_ledger
WITH affected AS (
    SELECT posting_date FROM journal SEMI JOIN journal_corrections USING (voucher)
    UNION SELECT posting_date FROM journal_upsert WHERE change_id IS NOT NULL
)
SELECT year, month, account_key, if(scenario_id = 'Plan', 1, 2) AS scenario_key,
       count(*) AS fact_rows, sum(raw_amount)::DECIMAL(28, 6) AS amount,
       EXISTS (SELECT 1 FROM affected WHERE year(posting_date) = year) AS replaced
FROM corrected_ledger
GROUP BY year, month, account_key, scenario_key
