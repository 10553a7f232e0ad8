-- uses: load_journal_csv, stream_corrections_merge, dim_account
WITH combined AS (
    SELECT *, true AS booked FROM journal UNION ALL BY NAME SELECT *, false AS booked FROM load_journal_csv
), once AS (
    SELECT DISTINCT * EXCLUDE (booked) FROM combined
), added AS (
    SELECT * EXCLUDE (change_id, changed_at, is_deleted) FROM stream_corrections_merge WHERE NOT is_deleted
), splits AS (
    SELECT account_id, sum(sign * coalesce(weight, 1.0))::DECIMAL(10, 4) AS factor
    FROM dim_account LEFT JOIN product_weights USING (account_id)
    WHERE coalesce(product_id, 'PRD-900') IN (SELECT product_id FROM products)
    GROUP BY account_id
), judged AS (
    SELECT posting_date, scenario_id,
           if(year(posting_date) BETWEEN 2022 AND 2024 AND scenario_id IN ('Ist', 'Plan')
              AND costcenter_id IN (SELECT costcenter_id FROM cost_centers),
              amount::DECIMAL(28, 2) * factor, NULL) AS effect
    FROM (SELECT * FROM once ANTI JOIN journal_corrections USING (voucher) UNION ALL BY NAME FROM added)
    LEFT JOIN splits USING (account_id)
), fates AS (
    SELECT posting_date, if(booked, 'journal', 'delivered') AS fate FROM combined
    UNION ALL SELECT posting_date, 'distinct' FROM once
    UNION ALL SELECT posting_date, 'removed' FROM once SEMI JOIN journal_corrections USING (voucher)
    UNION ALL SELECT posting_date, 'added' FROM added
    UNION ALL BY NAME SELECT *, if(effect IS NULL, 'rejected', 'loaded') AS fate FROM judged
)
SELECT year(posting_date)::INT AS year, month(posting_date)::INT AS month,
       count(*) FILTER (fate = 'journal') AS journal_rows,
       count(*) FILTER (fate = 'delivered') AS delivered_rows,
       journal_rows + delivered_rows - count(*) FILTER (fate = 'distinct') AS repeat_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'added') AS added_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       (sum(effect) FILTER (scenario_id = 'Ist'))::DECIMAL(28, 6) AS ebit_act,
       (sum(effect) FILTER (scenario_id = 'Plan'))::DECIMAL(28, 6) AS ebit_plan
FROM fates
GROUP BY 1, 2
