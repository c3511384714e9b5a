"""Readers: Parquet tables by name, CSV files with a null token, catalogs."""

from tablelab.sources.tables import read_table
from tablelab.sources.csv import read_csv, load_catalog

__all__ = ["read_table", "read_csv", "load_catalog"]
