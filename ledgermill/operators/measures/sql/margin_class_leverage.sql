-- uses: ledger_lines, calendar_months
WITH grid AS (
    SELECT DISTINCT year, quarter, unnest(['Hochmarge', 'Standard', 'Volumen']) AS margin_class
    FROM calendar_months
), classes AS (
    SELECT year, quarter, margin_class,
           sum(cm_act)::DECIMAL(28, 6) AS class_cm, sum(rev_act)::DECIMAL(28, 6) AS class_rev
    FROM ledger_lines GROUP BY ALL
), everything AS (
    SELECT year, quarter, sum(cm_act) AS cm, sum(rev_act) AS rev FROM ledger_lines GROUP BY ALL
)
SELECT year, quarter, margin_class, class_cm, class_rev,
       class_cm / nullif(cm, 0) AS class_cm_share, class_rev / nullif(rev, 0) AS class_rev_share,
       class_cm_share / nullif(class_rev_share, 0) AS leverage
FROM grid
LEFT JOIN classes USING (year, quarter, margin_class) LEFT JOIN everything USING (year, quarter)
