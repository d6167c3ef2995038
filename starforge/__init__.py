"""starforge: incremental star-schema ETL on Spark.

Turns raw daily event and order logs into star schemas: it stages the logs,
grows dimension tables with stable surrogate ids, builds event and order fact
tables, validates them and publishes them by append, overwrite or day-scoped
upsert. Every step is a DataFrame plan, so the same code runs on a laptop and
on a cluster.
"""

__all__ = ["model", "session"]
