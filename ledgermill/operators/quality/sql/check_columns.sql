WITH cells AS (
    SELECT 'journal' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM journal)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'accounts', * FROM accounts
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'cost_centers', * FROM cost_centers
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM products
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
), limits AS (
    SELECT table_name, column_name,
           CASE WHEN column_name = 'side' THEN 1
                WHEN column_name = 'account_id' THEN 4
                WHEN ends_with(column_name, '_id') THEN 10
                WHEN ends_with(column_name, '_type') THEN 20
                WHEN column_name IN ('voucher', 'margin_class') THEN 20
                WHEN column_name = 'area' THEN 50
                WHEN ends_with(column_name, '_name') THEN 100
                WHEN column_name = 'posting_text' THEN 200 END AS longest
    FROM information_schema.columns
    WHERE table_name IN ('journal', 'accounts', 'cost_centers', 'products')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(nullif(content, '')) AS missing,
       count(*) FILTER (length(content) > longest) AS too_long, missing + too_long = 0 AS ok
FROM limits LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
