"""Scalehouse: a lakehouse for industrial weighing telemetry, built on PySpark."""

from scalehouse.runtime import build_session
from scalehouse.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "build_session"]
