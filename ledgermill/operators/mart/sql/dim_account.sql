WITH placed AS (
    SELECT account_id, account_name,
           CASE WHEN account_id LIKE '4%' THEN 1
                WHEN account_id LIKE '5%' THEN 2
                WHEN account_id IN ('6000', '6010', '6020', '6030', '6100', '6200') THEN 3
                ELSE 4 END AS place
    FROM accounts
)
SELECT row_number() OVER (ORDER BY account_id)::INT AS account_key, account_id, account_name,
       ['Erlöse', 'COGS', 'Personalkosten', 'Sachkosten'][place] AS account_category,
       place AS account_category_sort,
       ['Umsatz', 'COGS', 'OpEx', 'OpEx'][place] AS pl_line,
       least(place, 3) AS pl_sort,
       if(place = 1, 1, -1) AS sign
FROM placed
