-- uses: area_months
SELECT area, year, month, rev_act, abs(cogs_act) AS cogs_act_abs, abs(opex_act) AS opex_act_abs,
       ebit_act, abs(cogs_act) / nullif(abs(rev_act), 0) AS cogs_share,
       abs(opex_act) / nullif(abs(rev_act), 0) AS opex_share,
       ebit_act / nullif(abs(rev_act), 0) AS ebit_share
FROM area_months
WHERE ebit_act IS NOT NULL
