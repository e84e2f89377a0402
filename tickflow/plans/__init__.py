"""Batch jobs and the query catalog built from the operators."""
