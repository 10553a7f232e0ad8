-- uses: calendar_days
SELECT year, quarter, month, month_name, max(full_date) AS month_end
FROM calendar_days
GROUP BY ALL
