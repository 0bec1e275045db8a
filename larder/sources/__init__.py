"""Table contracts, readers for the raw inputs and the writer of report tables."""

from larder.sources.schemas import SCHEMAS
from larder.sources.tables import read_stream, read_table, write_table

__all__ = ["SCHEMAS", "read_stream", "read_table", "write_table"]
