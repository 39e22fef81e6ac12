"""Sources and sinks: stored report tables, raw export lines, parsers and table refresh."""

from ledgerlens.sources.tables import SCHEMAS, TABLE_NAMES, Tables, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_tables", "read_table"]
