-- uses: area_months
SELECT year,
       nullif(count(*) FILTER (opex_plan <> 0 AND abs(opex_act - opex_plan) * 20 > abs(opex_plan)), 0)
           AS cells_out,
       nullif(count(opex_act), 0) AS cells_total,
       (SELECT count(DISTINCT area) FROM cost_centers) AS n_areas, 12 AS n_months
FROM calendar_months LEFT JOIN area_months USING (year, month)
GROUP BY year
