-- uses: signed_ledger
-- Each ledger row with its signed amount under every sum that it belongs to.
SELECT *,
       if(scenario_id = 'Ist', signed_amount, NULL) AS ebit_act,
       if(scenario_id = 'Plan', signed_amount, NULL) AS ebit_plan,
       if(pl_line = 'Umsatz', ebit_act, NULL) AS rev_act,
       if(pl_line = 'Umsatz', ebit_plan, NULL) AS rev_plan,
       if(pl_line = 'COGS', ebit_act, NULL) AS cogs_act,
       if(pl_line = 'COGS', ebit_plan, NULL) AS cogs_plan,
       if(pl_line <> 'OpEx', ebit_act, NULL) AS gross_act,
       if(pl_line <> 'OpEx', ebit_plan, NULL) AS gross_plan,
       if(pl_line = 'OpEx', ebit_act, NULL) AS opex_act,
       if(pl_line = 'OpEx', ebit_plan, NULL) AS opex_plan,
       if(account_category = 'Personalkosten', ebit_act, NULL) AS staff_act,
       if(account_category = 'Personalkosten', ebit_plan, NULL) AS staff_plan,
       if(account_category = 'Sachkosten', ebit_act, NULL) AS nonstaff_act,
       if(account_category = 'Sachkosten', ebit_plan, NULL) AS nonstaff_plan,
       if(cost_type_id = 'variabel', ebit_act, NULL) AS cm_act,
       if(cost_type_id = 'variabel', ebit_plan, NULL) AS cm_plan
FROM signed_ledger
