"""Customer segments, cohorts, churn models and business reports for a marketplace, on Spark."""

__version__ = "0.1.0"
