WITH sources AS (
    SELECT 'product' AS weight_set, account_id AS source_id,
           account_id IN (SELECT account_id FROM accounts) AS source_known
    FROM product_weights
    UNION SELECT 'cost_center', area, area IN (SELECT area FROM cost_centers)
    FROM (SELECT area FROM center_weights UNION SELECT area FROM plan_drivers)
), weights AS (
    SELECT 'product' AS weight_set, account_id AS source_id, weight,
           product_id IN (SELECT product_id FROM products) AS known
    FROM product_weights
    UNION ALL
    SELECT 'cost_center', area, weight, costcenter_id IN (SELECT costcenter_id FROM cost_centers)
    FROM center_weights
)
SELECT weight_set, source_id, count(weight) AS members,
       coalesce(sum(weight), 0)::DECIMAL(15, 4) AS weight_sum,
       count(*) FILTER (NOT known) AS unknown_members, source_known,
       weight_sum = 1 AND unknown_members = 0 AND source_known AS ok
FROM sources LEFT JOIN weights USING (weight_set, source_id)
GROUP BY weight_set, source_id, source_known
