"""Batch jobs that validate inputs, compose operators, write tables and log results."""
