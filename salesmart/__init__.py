"""A sales data mart on PySpark: ingestion, quality checks, star-schema loads and reports."""

from salesmart.session import build_session
from salesmart.sources.star import Star
from salesmart.sources.warehouse import Warehouse

__all__ = ["Star", "Warehouse", "build_session"]
