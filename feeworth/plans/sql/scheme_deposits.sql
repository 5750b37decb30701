-- uses: build_model_dataset
SELECT schemecode, scaling, list(date_trunc('quarter', nav_date)::DATE ORDER BY nav_date) AS days,
       list_reduce(list(factor * rolling_252d_return ORDER BY nav_date),
                   lambda value, r: value * (1 + r) + 15000, 0::DOUBLE) AS final_portfolio_value
FROM (SELECT *, unnest(['original', 'consistent']) AS scaling, unnest([0.25, 63]) AS factor FROM build_model_dataset)
GROUP BY schemecode, scaling
