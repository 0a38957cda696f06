"""Writers: Parquet, CSV, text, SequenceFile, JDBC and catalog tables."""
from fieldwork.sinks.catalog import cache_table, insert_by_position, save_table

__all__ = [
    
    "cache_table", "insert_by_position", "save_table",
]
