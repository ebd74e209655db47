"""Sources: declared-schema scans, JDBC range scans, dump text and artifacts."""

from tarmac.sources.tables import SCHEMAS, read_table, scan_source, table_location

__all__ = ["SCHEMAS", "read_table", "scan_source", "table_location"]
