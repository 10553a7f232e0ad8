-- uses: signed_ledger
SELECT *, scenario_key AS scenario_order,
       (SELECT count(*) FROM signed_ledger WHERE scenario_id = members.scenario_id) AS ledger_rows
FROM (VALUES (1, 'Plan', 'Budget'), (2, 'Ist', 'Ist'))
    AS members(scenario_key, scenario_id, scenario_label)
