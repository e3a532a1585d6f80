"""Football league analytics on Spark.

Stored match statistics, league tables, squad values and raw fetched web pages go in;
cleaned tables, season features, tier forecasts and rank regressions come out. Every
job is a DataFrame plan keyed by ``league`` first, so the work spreads over a cluster.
"""

__all__ = ["session"]
