"""Readers and writers: stored tables, CSV files, result sinks, saved models."""

from reelrank.sources.tables import SCHEMAS, read_table, table_path
from reelrank.sources.model_store import FactorModel, load_model, save_model

__all__ = ["SCHEMAS", "read_table", "table_path", "FactorModel", "load_model", "save_model"]
