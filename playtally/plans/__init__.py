"""Dashboard and analysis plans: functions from DataFrames to a DataFrame."""
