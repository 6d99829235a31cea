"""Table sources and sinks: declared-schema Parquet, CSV, JDBC and a cached extract."""

from tabulus.sources.cache import cached_extract
from tabulus.sources.csv import read_csv, write_csv
from tabulus.sources.jdbc import read_jdbc
from tabulus.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "cached_extract", "read_csv", "read_jdbc", "read_table", "write_csv"]
