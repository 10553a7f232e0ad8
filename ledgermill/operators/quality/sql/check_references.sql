-- uses: screened_postings
SELECT fault[1] AS rule_name, fault[2] AS bad_value, count(*) AS postings,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM (SELECT amount, unnest(faults || product_faults) AS fault FROM screened_postings)
GROUP BY ALL
