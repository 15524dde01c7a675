"""Cloud cost analysis: breakdowns, tag audits, savings, budgets, chargeback and forecasts."""
