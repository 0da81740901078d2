"""Declared schemas, feed readers and output sinks."""

from tillroll.sources import feeds, schemas, sinks, text

__all__ = ["feeds", "schemas", "sinks", "text"]
