"""Ingest, reconcile and compare price candles from many trading venues on Apache Spark."""

__version__ = "0.1.0"
