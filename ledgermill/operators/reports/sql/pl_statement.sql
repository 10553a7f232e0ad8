-- uses: ledger_lines
WITH sums AS (
    SELECT account_id, year, sum(ebit_act) AS a, sum(ebit_plan) AS p FROM ledger_lines GROUP BY ALL
), levels AS (
    SELECT year, pl_line, account_category, account_name,
           (3 - grouping(pl_line) - grouping(account_category) - grouping(account_name))::INT AS depth,
           sum(a)::DECIMAL(28, 6) AS amount_act, sum(p)::DECIMAL(28, 6) AS amount_plan,
           sum(py)::DECIMAL(28, 6) AS amount_py, max(sign) AS flip,
           min(pl_sort) AS line_no, min(account_category_sort) AS category_no, min(account_id) AS id
    FROM (SELECT *, unnest([2022, 2023, 2024]) AS year FROM dim_account)
    LEFT JOIN sums USING (account_id, year)
    LEFT JOIN (SELECT account_id, year + 1 AS year, a AS py FROM sums) USING (account_id, year)
    GROUP BY year, ROLLUP (pl_line, account_category, account_name)
)
SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY depth = 0, line_no, depth = 1, category_no, depth = 2, id
       )::INT AS row_no,
       depth, pl_line, account_category, account_name, amount_act, amount_plan, amount_py,
       (flip * (amount_act - coalesce(amount_plan, 0)))::DECIMAL(28, 6) AS var_nat,
       (flip * (amount_act - coalesce(amount_py, 0)))::DECIMAL(28, 6) AS var_py_nat,
       if(depth = 3, abs(amount_act), NULL) / nullif(
           max(abs(amount_act)) FILTER (depth = 2) OVER (PARTITION BY year, account_category), 0
       ) AS category_share
FROM levels
