-- uses: whole_quarter_labels
SELECT split_part(quarter, 'Q', 1)::INT AS year, expense_gap, count(*) AS row_count,
       avg((fund_return - index_return > expense_gap / 4)::INT) AS justified_share
FROM (SELECT *, unnest([0, 0.005, 0.01, 0.015, 0.02]::DOUBLE[]) AS expense_gap FROM whole_quarter_labels)
WHERE quarter_net_alpha IS NOT NULL
GROUP BY 1, 2
