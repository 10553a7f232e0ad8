-- uses: ledger_lines, calendar_months
-- Every month with the company's sums for the month and the year to date.
WITH sums AS (
    SELECT year, month, sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0"
    FROM ledger_lines GROUP BY year, month
)
SELECT *, (sum(COLUMNS('.*_(act|plan)$')) OVER so_far)::DECIMAL(28, 6) AS "\0_ytd"
FROM calendar_months LEFT JOIN sums USING (year, month)
WINDOW so_far AS (PARTITION BY year ORDER BY month)
