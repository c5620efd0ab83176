"""Wardlight: PySpark analytics for a star schema of hospital encounters.

Every job is a function ``job(spark, source, **options)`` that returns a DataFrame.
``source`` is a folder of Parquet tables or a :class:`Tables` instance.
"""

from wardlight.session import build_session
from wardlight.sources.tables import Tables

__all__ = ["Tables", "build_session"]
