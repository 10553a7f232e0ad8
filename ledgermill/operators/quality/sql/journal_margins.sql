SELECT fiscal_year, fiscal_period,
       (sum(amount) FILTER (side = 'H'))::DECIMAL(28, 2) AS credits,
       (sum(amount) FILTER (side = 'S'))::DECIMAL(28, 2) AS debits,
       (credits - debits) / nullif(credits, 0) AS margin
FROM journal
WHERE scenario_id = 'Ist' AND side IN ('H', 'S')
  AND amount IS NOT NULL AND fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
GROUP BY fiscal_year, fiscal_period
