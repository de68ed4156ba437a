"""Spark jobs for link graphs, traffic sensors, social streams and job monitoring logs."""

__version__ = "0.1.0"
