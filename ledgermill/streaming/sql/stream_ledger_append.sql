-- uses: signed_ledger
SELECT year, month, scenario_id, product_id, count(*) AS ledger_rows,
       sum(signed_amount)::DECIMAL(28, 6) AS signed_amount
FROM signed_ledger
GROUP BY ALL
