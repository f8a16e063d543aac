"""Readers and writers for the landed tables and report outputs."""

from cargopulse.sources.tables import SCHEMAS, read_table
from cargopulse.sources.csv import read_text_csv, write_csv

__all__ = ["SCHEMAS", "read_table", "read_text_csv", "write_csv"]
