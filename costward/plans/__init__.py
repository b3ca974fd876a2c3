"""Batch jobs and reports, assembled from the operators and sources."""
