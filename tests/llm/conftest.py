from hypothesis import HealthCheck, settings

# Disable timing checks because background Spark load makes per-example timings unreliable.
settings.register_profile(
    "beside spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside spark")
