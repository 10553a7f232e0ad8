-- uses: ledger_lines
WITH sums AS (
    SELECT area, product_id, year, quarter,
           coalesce(sum(COLUMNS(['rev_act', 'rev_plan', 'cm_act', 'cm_plan'])), 0)::DECIMAL(28, 6)
               AS "\0"
    FROM ledger_lines WHERE pl_line = 'Umsatz' OR cost_type_id = 'variabel'
    GROUP BY area, product_id, year, quarter
), volumes AS (
    SELECT area, year, quarter,
           coalesce(coalesce(sum(rev_act), 0) / nullif(sum(rev_plan), 0), 1) AS attained
    FROM ledger_lines GROUP BY area, year, quarter HAVING count(rev_act) + count(cm_act) > 0
)
SELECT sums.*, (cm_act - cm_plan)::DECIMAL(28, 6) AS cm_var,
       if(rev_plan = 0, 0, cm_plan * (attained - 1)) AS volume_effect,
       if(rev_plan = 0, 0, cm_plan * (rev_act / nullif(rev_plan, 0) - attained)) AS mix_effect,
       cm_act - cm_plan * coalesce(rev_act / nullif(rev_plan, 0), 1) AS rate_effect
FROM sums JOIN volumes USING (area, year, quarter)
