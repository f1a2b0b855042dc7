"""Spark jobs that turn stored grappling web pages into match tables and reports."""

__version__ = "0.1.0"
