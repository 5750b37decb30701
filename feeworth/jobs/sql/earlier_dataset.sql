-- uses: earlier_prices as prices, build_model_dataset
SELECT * FROM build_model_dataset
