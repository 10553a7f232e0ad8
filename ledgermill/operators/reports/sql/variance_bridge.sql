-- uses: area_months
WITH steps AS (
    SELECT area, year, month, unnest([1, 2, 3, 4, 5]) AS step_no,
           unnest(['Plan', 'Umsatz', 'COGS', 'OpEx', 'Ist']) AS step_name,
           unnest([
               coalesce(ebit_plan, 0), coalesce(rev_act, 0) - coalesce(rev_plan, 0),
               coalesce(cogs_act, 0) - coalesce(cogs_plan, 0),
               coalesce(opex_act, 0) - coalesce(opex_plan, 0), ebit_act
           ])::DECIMAL(28, 6) AS amount
    FROM area_months WHERE ebit_act IS NOT NULL
)
SELECT *, if(step_no IN (1, 5), 0, sum(amount) OVER earlier)::DECIMAL(28, 6) AS start_value,
       (start_value + amount)::DECIMAL(28, 6) AS end_value
FROM steps
WINDOW earlier AS (
    PARTITION BY area, year, month ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
