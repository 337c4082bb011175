"""Batch jobs that combine operators and commit the results to a store."""
