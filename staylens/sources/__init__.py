"""Readers and writers: Parquet tables, CSV, JSON Lines and GeoJSON."""
