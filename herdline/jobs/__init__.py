"""Batch jobs that chain operators, report on the data and write the results."""
