-- uses: ledger_lines
WITH margins AS (
    SELECT area, year, product_name, sum(cm_act) / nullif(abs(sum(rev_act)), 0) AS margin
    FROM ledger_lines WHERE product_name <> 'Gemeinkosten' GROUP BY ALL
)
SELECT area, year, count(*) AS n_products, max(margin) AS cm_margin_max,
       min(margin) AS cm_margin_min, (max(margin) - min(margin)) * 100 AS cm_spread_pp
FROM margins
WHERE margin IS NOT NULL
GROUP BY ALL
