-- uses: feature_snapshots, build_model_dataset
SELECT schemecode, quarter, nav_date, earlier_rows,
       CASE WHEN earlier_rows < 252 THEN 'short_history'
            WHEN excess_return IS NULL OR complete_rows < 252 THEN 'missing_return'
            ELSE 'zero_divisor' END AS reason,
       concat_ws(',',
                 if(rolling_252d_return IS NULL, 'rolling_252d_return', NULL),
                 if(rolling_volatility IS NULL, 'rolling_volatility', NULL),
                 if(rolling_sharpe IS NULL, 'rolling_sharpe', NULL),
                 if(beta IS NULL, 'beta', NULL),
                 if(alpha IS NULL, 'alpha', NULL),
                 if(information_ratio IS NULL, 'information_ratio', NULL),
                 if(net_alpha IS NULL, 'net_alpha', NULL),
                 if(momentum_90d IS NULL, 'momentum_90d', NULL)) AS missing_features
FROM feature_snapshots ANTI JOIN build_model_dataset USING (schemecode, quarter)
