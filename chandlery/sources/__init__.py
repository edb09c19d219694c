"""Data ingestion: feed definitions, responses, the loader, archives and seeds."""
