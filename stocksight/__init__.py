"""Medicine supply analytics on Spark.

Monthly stock and consumption records by product and health district are
validated, enriched, rolled up into KPI marts, scored for stockout risk and
used to backtest demand forecasts. Every operator is a function from
DataFrames to a DataFrame, planned by Catalyst and run on the cluster.
"""

__version__ = "0.1.0"
