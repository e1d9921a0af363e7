"""Readers of the raw tables and streams, and the result sinks."""

from shoplens.sources.tables import Tables, tables

__all__ = ["Tables", "tables"]
