"""Table sources and sinks."""

from capstan.sources.tables import read_series_csv, read_source, read_table

__all__ = [
    "read_table", "read_source", "read_series_csv",
    
]
