"""Structured Streaming versions of the summaries, imputation and moving averages. All are safe to restart."""
