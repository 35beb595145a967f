"""Statistical models: segmentation, retention curves, predictions, forecasts and uplift."""
