-- uses: expand_budget
SELECT account_id, area, costcenter_id, posting_date,
       if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2))::DECIMAL(18, 2) AS amount
FROM (
    SELECT *, amount::DECIMAL(28, 2) * weight AS exact
    FROM expand_budget JOIN center_weights USING (area)
)
