"""Fraud model training, persistence, explainability and scoring."""
