"""Batch jobs over the stored feeds: maintenance, data quality, reports and models."""
