"""Shelfline: a supply-chain warehouse on Spark, from landed CSV files to business metrics."""

from shelfline.session import build_session
from shelfline.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
