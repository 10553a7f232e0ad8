"""Report tables: scorecard, P&L statement, bridges, heat map, cost centre and product reports."""
