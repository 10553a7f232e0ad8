-- uses: signed_ledger
SELECT *, cost_type_key AS cost_type_order,
       (SELECT count(*) FROM signed_ledger WHERE cost_type_id = members.cost_type_id) AS ledger_rows
FROM (VALUES (1, 'variabel', 'Variable Kosten'), (2, 'fix', 'Fixkosten'))
    AS members(cost_type_key, cost_type_id, cost_type_label)
