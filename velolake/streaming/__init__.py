"""Structured Streaming jobs: continuous ingest of landed files and live trip views."""
