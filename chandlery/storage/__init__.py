"""Parquet tables with crash recovery, and scratch space on shared storage."""
