"""Outputs: the index sinks (a document table, or HTTP loaders fed Avro
batches) and the wide-column cell table."""

from revcell.sinks.cell_table import CellStore

__all__ = ["CellStore"]
