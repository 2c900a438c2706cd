"""Predefined queries that take a SparkSession and a landing directory and return a DataFrame.

A query that wraps a job runs it end to end against a new warehouse in the shared scratch
directory and returns its output. To keep the results, call the job in ``desklens.plans`` or
``desklens.streaming`` with your own warehouse.
"""

from datetime import date

# Default reference date for measuring open-ended periods and customer ages.
DEFAULT_AS_OF = date(2025, 12, 31)
