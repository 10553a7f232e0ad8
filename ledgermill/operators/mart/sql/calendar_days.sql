SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date,
       year(d)::INT AS year, quarter(d)::INT AS quarter, 'Q' || quarter(d) AS quarter_name,
       month(d)::INT AS month,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
        'Oktober', 'November', 'Dezember'][month(d)] AS month_name,
       left(month_name, 3) AS month_short, week(d)::INT AS week, day(d)::INT AS day,
       ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag',
        'Sonntag'][isodow(d)] AS weekday_name,
       isodow(d) > 5 AS is_weekend, strftime(d, '%Y-%m') AS year_month
FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(d)
