"""Estimators that fit many models in a single batch, and the missingness models built on them."""
