-- uses: master_panel as panel, build_model_dataset, build_fund_universe
SELECT schemecode, quarter, schemename, build_model_dataset.* EXCLUDE (schemecode, quarter)
FROM build_model_dataset JOIN build_fund_universe USING (schemecode)
