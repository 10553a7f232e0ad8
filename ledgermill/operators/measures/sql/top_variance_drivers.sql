-- uses: scenario_totals
WITH gaps AS (
    SELECT *, (amount_act - coalesce(amount_plan, 0))::DECIMAL(28, 6) AS var_plan FROM scenario_totals
)
SELECT year, month,
       row_number() OVER (PARTITION BY year, month ORDER BY var_plan, account_id, costcenter_id)::INT
           AS rank_no,
       account_id, costcenter_id, amount_act, amount_plan, var_plan,
       var_plan / sum(var_plan) OVER (PARTITION BY year, month) AS shortfall_share
FROM gaps
WHERE var_plan < 0
QUALIFY rank_no <= 10
