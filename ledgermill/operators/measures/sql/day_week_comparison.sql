-- uses: ledger_lines, calendar_days
WITH bounds AS (
    SELECT 'day' AS grain, full_date AS first_day, full_date AS last_day, week FROM calendar_days
    UNION ALL
    SELECT 'week', min(full_date), max(full_date), week
    FROM calendar_days GROUP BY year, week, date_trunc('week', full_date)
), cells AS (
    SELECT area, full_date AS posted, sum(COLUMNS('^(rev|ebit)_.*')) AS "\0"
    FROM ledger_lines GROUP BY area, full_date
), placed AS (
    SELECT *, first_day - INTERVAL 1 YEAR AS first_before, last_day - INTERVAL 1 YEAR AS last_before,
           posted BETWEEN first_day AND last_day AS own,
           posted BETWEEN first_before AND last_before AS earlier,
           posted BETWEEN date_trunc('year', last_day) AND last_day AS so_far,
           posted BETWEEN date_trunc('year', last_before) AND last_before AS earlier_so_far
    FROM bounds, cells
)
SELECT area, grain, first_day, last_day, week,
       (sum(rev_act) FILTER (own))::DECIMAL(28, 6) AS rev_act,
       (sum(rev_act) FILTER (earlier))::DECIMAL(28, 6) AS rev_py,
       (sum(rev_act) FILTER (so_far))::DECIMAL(28, 6) AS rev_act_ytd,
       (sum(rev_plan) FILTER (so_far))::DECIMAL(28, 6) AS rev_plan_ytd,
       (sum(rev_act) FILTER (earlier_so_far))::DECIMAL(28, 6) AS rev_py_ytd,
       (sum(ebit_act) FILTER (own))::DECIMAL(28, 6) AS ebit_act,
       (sum(ebit_act) FILTER (earlier))::DECIMAL(28, 6) AS ebit_py,
       (sum(ebit_act) FILTER (so_far))::DECIMAL(28, 6) AS ebit_act_ytd,
       (sum(ebit_plan) FILTER (so_far))::DECIMAL(28, 6) AS ebit_plan_ytd,
       (sum(ebit_act) FILTER (earlier_so_far))::DECIMAL(28, 6) AS ebit_py_ytd
FROM placed
GROUP BY area, grain, first_day, last_day, week
