"""Batch jobs that read their inputs, run the operators and write their results to a target."""
