-- uses: journal_margins
WITH once AS (
    SELECT *, count(*) AS copies FROM journal GROUP BY ALL
), totals AS (
    SELECT kind || '_' || scenario_id || '_' || fiscal_year AS check_name, copies,
           CASE WHEN side = 'H' THEN amount WHEN side = 'S' AND kind = 'ebit' THEN -amount END AS part
    FROM (VALUES ('revenue'), ('ebit')) AS kinds(kind)
    CROSS JOIN (VALUES ('Ist'), ('Plan')) AS scenarios(scenario_id)
    CROSS JOIN (VALUES (2022), (2023), (2024)) AS years(fiscal_year)
    LEFT JOIN once USING (scenario_id, fiscal_year)
), checks (check_name, actual, expected, tolerance) AS (
    SELECT 'rows', coalesce(sum(copies), 0)::DOUBLE, count(*)::DOUBLE, 0 FROM once
    UNION ALL
    SELECT 'accounts', count(DISTINCT account_id), (SELECT count(*) FROM accounts), 0 FROM journal
    UNION ALL
    SELECT 'cost_centers', count(DISTINCT costcenter_id), (SELECT count(*) FROM cost_centers), 0
    FROM journal
    UNION ALL
    SELECT 'months', count(DISTINCT date_trunc('month', posting_date)), 36, 0 FROM journal
    UNION ALL
    SELECT 'not_positive', count(*) FILTER (coalesce(amount, 0) <= 0), 0, 0 FROM journal
    UNION ALL
    SELECT 'below_floor', count(*) FILTER (margin < 0.01999), 0, 0 FROM journal_margins
    UNION ALL
    SELECT 'margin_2024_' || period, margin, target, 0.00001
    FROM (VALUES (1, 0.032), (2, 0.02), (3, 0.0675)) AS targets(period, target)
    LEFT JOIN journal_margins ON fiscal_year = 2024 AND fiscal_period = period
    UNION ALL
    SELECT check_name, coalesce(sum(part::DECIMAL(28, 2) * copies::INT), 0), coalesce(sum(part), 0),
           0.005
    FROM totals GROUP BY check_name
)
SELECT check_name, actual, expected, coalesce(abs(actual - expected) <= tolerance, false) AS ok
FROM checks
