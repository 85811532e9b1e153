"""kilotrack: per-user body-weight time series on Apache Spark.

Turns raw device payloads into one weight per user and day, loads new days
without overwriting stored ones, applies manual inserts, updates and deletes,
and computes weekly averages, week-over-week change, estimated calorie
balance, goal scores and period summaries for every user at once.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters into scans, prune columns and keep
the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
