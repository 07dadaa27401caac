"""Spark jobs that build, validate and analyse an auto parts catalogue."""

__version__ = "0.1.0"
