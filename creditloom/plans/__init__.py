"""Batch jobs that apply operators and models to the lending tables and write the results."""
