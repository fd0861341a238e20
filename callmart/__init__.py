"""A PySpark data warehouse for call records: pricing, billing reports and churn modelling."""

__version__ = "0.1.0"
