"""Generate ensembles, probabilities and standard-format forecasts from fitted models and weather forecasts."""
