"""Persisted tables that Structured Streaming updates incrementally as files arrive or deliveries complete."""

from tarncast.streaming import ensembles, readings, weather

# Each factory takes the inputs and a dedicated folder, and returns an unstarted `LiveTable`.
LIVE_TABLES = {
    "daily_weather": weather.daily_means,
    "run_readiness": weather.run_readiness,
    "bloom_outlook": weather.bloom_outlook,
    "latest_readings": readings.latest_readings,
    "forecast_scores": readings.forecast_scores,
    "bloom_transitions": readings.bloom_transitions,
    "ensemble_moments": ensembles.ensemble_moments,
}
