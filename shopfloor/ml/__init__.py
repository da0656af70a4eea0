"""Failure, anomaly and defect rate models, with feature engineering and evaluation."""
