"""Market-basket analytics on Spark.

Transaction lines (one row per unit sold) go in; data-quality metrics,
anomaly checks, frequent itemsets, association rules, recommendations, a
product graph, behaviour segments, daily series with ARIMA forecasts,
approximate sketches and streaming counters come out, all as DataFrames.

Subpackages:

* ``sources``   - table schemas, readers, the sale-time parser and exports.
* ``functions`` - column-level helpers (name keys, z-scores, text formats).
* ``operators`` - the analytic operators, ``DataFrame -> DataFrame``.
* ``plans``     - ready-made jobs over a folder of tables, ``(spark, dir)``.
* ``streaming`` - Structured Streaming jobs over a landing folder.
"""

__version__ = "0.1.0"
