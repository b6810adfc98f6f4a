"""turnstile: attendance forecasting for scheduled ball games, built on Spark.

Raw schedule, game-feed, venue and hourly-weather API landings become a star
schema through keyed, idempotent merges; rolling team-form features feed a
regression forest; calibrated prediction intervals are published and
reported on. Every step is a DataFrame -> DataFrame function, so Catalyst plans
the whole chain and the work scales with the cluster.
"""

__version__ = "0.1.0"
