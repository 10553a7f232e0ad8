-- uses: area_months
WITH sums AS (
    SELECT area, year, quarter, sum(COLUMNS('.*_act$')) AS "\0"
    FROM area_months GROUP BY area, year, quarter
)
SELECT a.area, a.year, a.quarter,
       (coalesce(a.rev_act, 0) - b.rev_act) / nullif(abs(b.rev_act), 0) AS rev_yoy,
       (coalesce(a.cogs_act, 0) - b.cogs_act) / nullif(abs(b.cogs_act), 0) AS cogs_yoy,
       (coalesce(a.gross_act, 0) - b.gross_act) / nullif(abs(b.gross_act), 0) AS gross_yoy,
       (coalesce(a.opex_act, 0) - b.opex_act) / nullif(abs(b.opex_act), 0) AS opex_yoy,
       (coalesce(a.ebit_act, 0) - b.ebit_act) / nullif(abs(b.ebit_act), 0) AS ebit_yoy
FROM sums AS a LEFT JOIN sums AS b ON (b.area, b.year + 1, b.quarter) = (a.area, a.year, a.quarter)
