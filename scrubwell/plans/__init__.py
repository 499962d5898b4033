"""Batch jobs over layoff reports, composed from the operators."""
