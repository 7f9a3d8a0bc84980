"""Prediction and clustering models built with Spark ML.

Each predictive job trains on rows before a cutoff date, scores the holdout rows after it and logs
evaluation metrics for them.
"""
