-- uses: year_to_date
SELECT costcenter_id, year, so_far.month, so_far.ebit_act_ytd, december.ebit_plan_ytd AS ebit_plan_fy
FROM year_to_date AS so_far JOIN year_to_date AS december USING (costcenter_id, year)
WHERE december.month = 12
