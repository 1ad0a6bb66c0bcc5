"""Clustering and churn classification, with distributed training on the full dataset."""
