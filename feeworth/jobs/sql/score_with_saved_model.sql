-- uses: build_model_dataset
WITH RECURSIVE tree_nodes AS (
    SELECT tree_no, unnest(range(len(nodes))) AS node_no, unnest(nodes, recursive := true) FROM saved_trees
), walk AS (
    SELECT schemecode, quarter, unnest((SELECT list(tree_no) FROM saved_trees)) AS tree_no, 0 AS node_no
    FROM build_model_dataset
    UNION ALL
    SELECT schemecode, quarter, tree_no,
           if(CASE feature WHEN 'rolling_252d_return' THEN rolling_252d_return
                           WHEN 'rolling_volatility' THEN rolling_volatility
                           WHEN 'rolling_sharpe' THEN rolling_sharpe
                           WHEN 'beta' THEN beta
                           WHEN 'alpha' THEN alpha
                           WHEN 'information_ratio' THEN information_ratio
                           WHEN 'expense_gap' THEN expense_gap
                           WHEN 'momentum_90d' THEN momentum_90d END < threshold, left_child, right_child)
    FROM walk JOIN tree_nodes USING (tree_no, node_no) JOIN build_model_dataset USING (schemecode, quarter)
    WHERE feature IS NOT NULL
)
SELECT schemecode, quarter, list_sum(list(leaf_value ORDER BY tree_no)) AS log_odds,
       1 / (1 + exp(-log_odds)) AS prediction_prob, (prediction_prob > 0.5)::INT AS prediction
FROM walk JOIN tree_nodes USING (tree_no, node_no)
WHERE feature IS NULL
GROUP BY schemecode, quarter
