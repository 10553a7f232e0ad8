WITH taken AS (
    SELECT *, side = if(account_id LIKE '4%', 'S', 'H') AS conflict
    FROM journal SEMI JOIN accounts USING (account_id)
    WHERE scenario_id = 'Ist' AND amount IS NOT NULL AND year(posting_date) BETWEEN 2022 AND 2024
)
SELECT account_id, year(posting_date)::INT AS year, count(*) AS postings,
       count(*) FILTER (conflict) AS conflicts,
       (sum(amount) FILTER (conflict))::DECIMAL(28, 2) AS conflict_amount,
       (conflict_amount * if(account_id LIKE '4%', -2, 2))::DECIMAL(28, 2) AS ebit_effect
FROM taken
GROUP BY account_id, year
HAVING conflicts > 0
