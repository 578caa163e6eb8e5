"""Operators over the clean tables: trip analytics, stop history, graphs, sketches, merges."""
