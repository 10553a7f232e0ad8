SELECT year(posting_date)::INT AS year, month(posting_date)::INT AS month, fiscal_year, fiscal_period,
       count(*) AS postings,
       coalesce(sum(amount) FILTER (side = 'H'), 0)::DECIMAL(28, 2) AS credits,
       coalesce(sum(amount) FILTER (side = 'S'), 0)::DECIMAL(28, 2) AS debits
FROM journal
WHERE scenario_id = 'Ist' AND fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
  AND (fiscal_year <> year(posting_date) OR fiscal_period <> month(posting_date))
GROUP BY ALL
