SELECT DISTINCT flow_id, portfolio_id AS portfolio, flow_date, amount
FROM cash_flows
WHERE flow_date IS NOT NULL AND isfinite(amount)
