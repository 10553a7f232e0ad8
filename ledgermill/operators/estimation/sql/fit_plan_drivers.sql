-- uses: signed_ledger, budget_months
WITH actuals AS (
    SELECT account_id, area, year, month, sum(raw_amount) AS y
    FROM signed_ledger WHERE scenario_id = 'Ist' GROUP BY ALL
), points AS (
    SELECT account_id, area, y, factor AS f
    FROM actuals JOIN budget_months USING (account_id, area, year, month)
)
SELECT account_id, area, monthly_base, count(y)::INT AS months_used,
       sum(y * f) / nullif(sum(f * f), 0) AS fitted_base,
       fitted_base / nullif(monthly_base, 0) AS base_ratio
FROM plan_drivers LEFT JOIN points USING (account_id, area)
GROUP BY account_id, area, monthly_base
