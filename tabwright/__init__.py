"""Spark jobs to profile, clean and encode tables, and to train and evaluate models on them."""

from tabwright.errors import UnfitData
from tabwright.session import build_session

__all__ = ["UnfitData", "build_session"]
