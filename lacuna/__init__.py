"""Lacuna: analyse and impute missing values in large tables, and smooth noisy time series, on Spark."""
