"""Churn prediction: customer-month cases, train/test splits, models and evaluation."""
