-- Amounts are scaled in whole cents, where quotient and remainder are exact.
WITH weak AS (
    SELECT fiscal_year, fiscal_period, scenario_id, 'H' AS side,
           (coalesce(sum(amount) FILTER (journal.side = 'S'), 0) * 100)::HUGEINT * 100 AS n,
           (sum(amount) FILTER (journal.side = 'H') * 100)::HUGEINT * 98 AS d
    FROM journal WHERE scenario_id = 'Ist'
    GROUP BY fiscal_year, fiscal_period, scenario_id HAVING d > 0 AND n > d
), scaled AS (
    SELECT *, (amount::DECIMAL(28, 2) * 100)::HUGEINT * n AS x,
           (2 * abs(x) + d) // (2 * d) - (2 * abs(x) % (4 * d) = d)::INT AS cents
    FROM journal LEFT JOIN weak USING (fiscal_year, fiscal_period, scenario_id, side)
)
SELECT voucher, posting_date, account_id, costcenter_id, side, scenario_id, fiscal_year,
       fiscal_period, amount,
       coalesce((sign(x) * cents)::BIGINT * 0.01, amount)::DECIMAL(18, 2) AS adjusted_amount
FROM scaled
