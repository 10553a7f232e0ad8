WITH keyed (table_name, column_name, key_value, whole_row) AS (
    SELECT 'journal', 'voucher', voucher, to_json(journal) FROM journal
    UNION ALL SELECT 'accounts', 'account_id', account_id, to_json(accounts) FROM accounts
    UNION ALL SELECT 'accounts', 'account_name', account_name, to_json(accounts) FROM accounts
    UNION ALL SELECT 'cost_centers', 'costcenter_id', costcenter_id, to_json(c) FROM cost_centers c
    UNION ALL SELECT 'cost_centers', 'costcenter_name', costcenter_name, to_json(c) FROM cost_centers c
    UNION ALL SELECT 'products', 'product_id', product_id, to_json(products) FROM products
    UNION ALL SELECT 'products', 'product_name', product_name, to_json(products) FROM products
)
SELECT table_name, column_name, key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
