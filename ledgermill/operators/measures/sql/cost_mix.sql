-- uses: area_months
SELECT area, year, month, abs(staff_act_ytd) AS staff_act_ytd_abs,
       abs(nonstaff_act_ytd) AS nonstaff_act_ytd_abs, abs(opex_act_ytd) AS opex_act_ytd_abs,
       staff_act_ytd_abs / nullif(opex_act_ytd_abs, 0) AS staff_intensity,
       nonstaff_act_ytd_abs / nullif(opex_act_ytd_abs, 0) AS nonstaff_intensity
FROM area_months
