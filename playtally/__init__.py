"""Product analytics for a mobile battle game's event log, built on Spark.

The library turns the raw client event log (one row per player event with a
JSON payload) into a user dimension and dashboard tables ("marts"), plus
data-quality, revenue, retention and streaming jobs.  Every job is a function
from DataFrames to a DataFrame made of built-in Spark expressions; the
``plans.refresh`` module rebuilds all dashboard tables in one run.
"""

__version__ = "0.1.0"
