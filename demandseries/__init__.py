"""Daily demand forecasting over many series with Spark.

The package turns raw order lines into one gap-free daily series per
product/warehouse/category key, cleans and imputes them, builds lag features and
next-day targets, and scores persistence, average and random-forest forecasts.
Every step is a DataFrame transformation partitioned by series key.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
