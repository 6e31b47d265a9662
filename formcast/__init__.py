"""formcast: panel and time-series analytics for fantasy-football data on Spark.

The library turns weekly round files (one row per squad player per fixture) into a
clean player-fixture panel, derives leak-free rolling features per player and per
team, freezes them at a forecast origin, builds padded match sequences, expands
future fixtures into rows to score, and back-tests baselines and ``pyspark.ml``
regressors over rolling origins.  Every operation takes and returns DataFrames and
runs on Spark's SQL engine.
"""

__version__ = "0.1.0"
