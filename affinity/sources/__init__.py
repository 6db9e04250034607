"""Readers for the input tables: the rental store's own tables and stand-ins mapped from order tables."""

from affinity.sources.inputs import Inputs, SchemaMismatch, load_inputs, read_input, table_path

__all__ = ["Inputs", "SchemaMismatch", "load_inputs", "read_input", "table_path"]
