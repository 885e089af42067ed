"""Batch jobs that move data between the layers of a data lake."""
