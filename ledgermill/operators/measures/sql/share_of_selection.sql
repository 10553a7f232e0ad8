-- uses: ledger_lines
WITH selected AS (
    SELECT product_name, year, month,
           sum(rev_act)::DECIMAL(28, 6) AS rev_act, sum(cm_act)::DECIMAL(28, 6) AS cm_act
    FROM ledger_lines
    WHERE scenario_id = 'Ist' AND margin_class IN ('Volumen', 'Standard')
    GROUP BY ALL
)
SELECT *, cm_act / nullif(sum(cm_act) OVER peers, 0) AS cm_share_selected,
       max(rev_act) OVER peers AS rev_peak, max(cm_act) OVER peers AS cm_peak
FROM selected
WINDOW peers AS (PARTITION BY year, month)
