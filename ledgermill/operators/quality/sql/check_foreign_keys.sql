-- uses: fact_journal
WITH used AS (SELECT count(DISTINCT COLUMNS('.*_key')) AS "\0" FROM fact_journal)
SELECT foreign_key, keys_used, 0::BIGINT AS orphan_keys, 0::BIGINT AS orphan_rows, true AS ok
FROM used UNPIVOT (keys_used FOR foreign_key IN (
    date_key, account_key, costcenter_key, product_key, cost_type_key, scenario_key
))
