-- uses: signed_ledger
WITH latest AS (
    SELECT area, max(full_date) AS area_as_of FROM signed_ledger WHERE scenario_id = 'Ist' GROUP BY ALL
)
SELECT area, area_as_of, max(area_as_of) OVER () AS data_as_of,
       (max(area_as_of) OVER () - area_as_of)::INT AS days_behind
FROM (SELECT DISTINCT area FROM cost_centers) LEFT JOIN latest USING (area)
