-- uses: kpi_scorecard, pl_bridge, pl_statement, break_even, variance_bridge, variance_heatmap, cost_center_report, area_months_out_of_tolerance, product_margin_report, margin_class_leverage
SELECT 'overview' AS page, 'kpi_scorecard' AS table_name, count(*) AS row_count FROM kpi_scorecard
UNION ALL SELECT 'overview', 'pl_bridge', count(*) FROM pl_bridge
UNION ALL SELECT 'structure', 'pl_statement', count(*) FROM pl_statement
UNION ALL SELECT 'structure', 'break_even', count(*) FROM break_even
UNION ALL SELECT 'variance', 'variance_bridge', count(*) FROM variance_bridge
UNION ALL SELECT 'variance', 'variance_heatmap', count(*) FROM variance_heatmap
UNION ALL SELECT 'costs', 'cost_center_report', count(*) FROM cost_center_report
UNION ALL SELECT 'costs', 'area_months_out_of_tolerance', count(*) FROM area_months_out_of_tolerance
UNION ALL SELECT 'products', 'product_margin_report', count(*) FROM product_margin_report
UNION ALL SELECT 'products', 'margin_class_leverage', count(*) FROM margin_class_leverage
