"""Film-catalogue snapshot mart on Spark.

Daily snapshots of a film catalogue land as raw, day-partitioned tables.
This package turns them into a small star schema (titles, producers,
directors, genres and an allocated fact table) and into the reports,
validations and history views a data team builds on top of it, all as
Spark DataFrame / SQL plans.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
