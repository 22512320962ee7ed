"""Reporting tables from ERP, CRM and marketing extracts, built with PySpark."""

from tallyhouse.session import build_session
from tallyhouse.settings import Settings

__all__ = ["Settings", "build_session"]
