"""Help-desk analytics on Spark: marts, SLA and agent reports, data checks and ticket models."""

__version__ = "0.1.0"
