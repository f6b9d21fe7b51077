"""Validate, maintain and report on a track operator's riders, bikes and sessions with Spark."""

from ridelog.model import Changes, Edit, Tables
from ridelog.store import Store, open_tables

__all__ = ["Changes", "Edit", "Store", "Tables", "open_tables"]
