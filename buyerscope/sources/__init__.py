"""Readers for the marketplace's tables and exports, and writers for job results."""
