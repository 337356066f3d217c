from hypothesis import HealthCheck, settings

# These tests compete with a Spark session for resources, so per-example timings are unreliable.
settings.register_profile(
    "spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("spark")
