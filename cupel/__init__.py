"""Cupel: a customer-profile lakehouse on PySpark.

Profiles are ingested from captured API responses through a topic, a landing store and a stage into
bronze, silver and gold tables, then exported as CSV. Start with `Lake` and `cupel.plans`.
"""

from cupel.session import build_session
from cupel.sources.lake import Lake

__all__ = ["Lake", "build_session"]
