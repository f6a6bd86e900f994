"""Statistical estimates from Silver: cost quantiles, adjusted failure factors and predictions."""
