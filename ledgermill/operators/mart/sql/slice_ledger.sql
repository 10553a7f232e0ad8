-- uses: signed_ledger
SELECT full_date, account_id, pl_line, costcenter_id, area, product_id, product_name, margin_class,
       signed_amount
FROM signed_ledger
WHERE year = 2024 AND scenario_id = 'Ist' AND pl_line IN ('Umsatz', 'COGS')
  AND product_name <> 'Gemeinkosten'
