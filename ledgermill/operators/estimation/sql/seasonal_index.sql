-- uses: signed_ledger
WITH complete AS (
    SELECT account_id, area, year, month, sum(raw_amount) AS amount
    FROM signed_ledger WHERE scenario_id = 'Ist'
    GROUP BY account_id, area, year, month
    QUALIFY count(*) FILTER (amount > 0) OVER (PARTITION BY account_id, area, year) = 12
)
SELECT account_id, area, month AS month_no, count(*)::INT AS years_used,
       12 * sum(amount) / sum(sum(amount)) OVER (PARTITION BY account_id, area) AS factor
FROM complete
GROUP BY account_id, area, month
