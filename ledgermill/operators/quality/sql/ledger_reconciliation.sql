-- uses: screened_postings
WITH terms AS (
    SELECT scenario_id, posting_date, amount AS posted, if(len(faults) > 0, amount, 0) AS dropped,
           0 AS share, true AS known
    FROM screened_postings WHERE amount IS NOT NULL
    UNION ALL
    SELECT scenario_id, posting_date, 0, 0, amount::DECIMAL(28, 2) * coalesce(weight, 1.0),
           coalesce(product_id, 'PRD-900') IN (SELECT product_id FROM products)
    FROM screened_postings LEFT JOIN product_weights USING (account_id) WHERE len(faults) = 0
)
SELECT scenario_id, year(posting_date)::INT AS year,
       sum(posted)::DECIMAL(28, 6) AS journal_amount, sum(dropped)::DECIMAL(28, 6) AS dropped_amount,
       (sum(share) - sum(posted) + sum(dropped))::DECIMAL(28, 6) AS weight_gap,
       sum(if(known, 0, share))::DECIMAL(28, 6) AS unknown_product_amount,
       sum(if(known, share, 0))::DECIMAL(28, 6) AS fact_amount
FROM terms
GROUP BY ALL
