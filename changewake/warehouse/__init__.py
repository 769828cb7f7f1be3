"""Warehouse table definitions, storage layout and SQL catalog registration."""

from changewake.warehouse.store import Warehouse

__all__ = ["Warehouse"]
