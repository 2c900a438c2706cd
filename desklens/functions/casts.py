"""SQL expressions that cast raw values to their target types.

The casts are SQL strings rather than ``Column`` objects because the staging models are published as
catalog views, which are stored as SQL text. DataFrame code reuses the strings via ``selectExpr``.
"""

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def instant_sql(column: str) -> str:
    """Return SQL that parses an ISO timestamp, defaulting to UTC; invalid input yields null.

    The patterns reject partial values that Spark's lenient cast would accept, such as a bare year
    or time of day. Values without a zone are converted via their offset from the epoch rather than
    cast directly, so the result does not depend on the session time zone.
    """
    since_epoch = f"try_cast({column} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'"
    utc_timestamp = f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(18, 6)))"
    return (
        rf"CASE WHEN {column} RLIKE r'^{_TIME}\z' THEN {utc_timestamp} "
        rf"WHEN {column} RLIKE r'^{_TIME}{_ZONE}\z' THEN try_cast({column} AS TIMESTAMP_LTZ) END"
    )


def date_sql(column: str) -> str:
    """Return SQL that parses a ``YYYY-MM-DD`` date; other formats and invalid dates yield null."""
    return rf"IF({column} RLIKE r'^{_DATE}\z', try_cast({column} AS DATE), NULL)"


def number_sql(column: str) -> str:
    """Return SQL that replaces NaN, the exporter's missing-value sentinel, with null."""
    return f"nanvl({column}, NULL)"


def whole_number_sql(column: str) -> str:
    """Return SQL that rounds a double half away from zero to a bigint; a plain cast truncates."""
    return f"try_cast({column} + signum({column}) / 2 AS BIGINT)"
