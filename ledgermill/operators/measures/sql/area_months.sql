-- uses: ledger_lines, calendar_months
-- Every month of each area with ledger rows, with its sums for the month and the year to date.
WITH sums AS (
    SELECT area, year, month, sum(COLUMNS('.*_(act|plan)$'))::DECIMAL(28, 6) AS "\0"
    FROM ledger_lines GROUP BY area, year, month
)
SELECT *, (sum(COLUMNS('.*_(act|plan)$')) OVER so_far)::DECIMAL(28, 6) AS "\0_ytd"
FROM (SELECT DISTINCT area FROM sums) CROSS JOIN calendar_months
LEFT JOIN sums USING (area, year, month)
WINDOW so_far AS (PARTITION BY area, year ORDER BY month)
