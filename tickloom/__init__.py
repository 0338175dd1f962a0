"""Spark jobs that turn raw trade and visa application feeds into analytics tables."""

__version__ = "0.1.0"
