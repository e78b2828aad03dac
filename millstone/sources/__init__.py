"""Reading and writing the sales model: scans with declared schemas, the
relational-database connector, and output sinks."""

from millstone.sources.tables import Tables, collapse_deliveries, load_table

__all__ = ["Tables", "collapse_deliveries", "load_table"]
