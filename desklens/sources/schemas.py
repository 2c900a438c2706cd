"""Schema definitions for the landing tables and the score table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_FLAG = BooleanType()
_NUMBER = DoubleType()
_WHOLE, _INSTANT = LongType(), TimestampType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The help-desk export writes dates and timestamps as strings; the staging models parse them.
LANDING_SCHEMAS = {
    "agents": _schema(
        agent_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        team=_TEXT,
        level=_TEXT,
        hire_date=_TEXT,
        is_active=_FLAG,
        created_at=_TEXT,
    ),
    "agent_team_history": _schema(
        history_id=_TEXT,
        agent_id=_TEXT,
        team=_TEXT,
        effective_from=_TEXT,
        effective_to=_TEXT,
        is_current=_FLAG,
    ),
    "customers": _schema(
        customer_id=_TEXT,
        company_name=_TEXT,
        contact_name=_TEXT,
        email=_TEXT,
        plan=_TEXT,
        country=_TEXT,
        created_at=_TEXT,
        mrr=_NUMBER,
    ),
    "tickets": _schema(
        ticket_id=_TEXT,
        customer_id=_TEXT,
        agent_id=_TEXT,
        subject=_TEXT,
        category=_TEXT,
        priority=_TEXT,
        status=_TEXT,
        channel=_TEXT,
        created_at=_TEXT,
        first_response_at=_TEXT,
        resolved_at=_TEXT,
        first_response_hours=_NUMBER,
        resolution_hours=_NUMBER,
        sla_target_hours=_NUMBER,
        sla_breached=_FLAG,
        is_escalated=_FLAG,
        csat_score=_NUMBER,
        satisfaction_rating=_TEXT,
    ),
    "ticket_comments": _schema(
        comment_id=_TEXT,
        ticket_id=_TEXT,
        author_type=_TEXT,
        body=_TEXT,
        created_at=_TEXT,
    ),
    "model_scores": _schema(
        ticket_id=_TEXT,
        predicted_category=_TEXT,
        category_confidence=_NUMBER,
        escalation_probability=_NUMBER,
        scored_at=_INSTANT,
    ),
    "ticket_updates": _schema(
        update_id=_WHOLE,
        ticket_id=_TEXT,
        op=_TEXT,
        updated_at=_INSTANT,
        customer_id=_TEXT,
        agent_id=_TEXT,
        subject=_TEXT,
        category=_TEXT,
        priority=_TEXT,
        status=_TEXT,
        channel=_TEXT,
        created_at=_TEXT,
        first_response_at=_TEXT,
        resolved_at=_TEXT,
        is_escalated=_FLAG,
        csat_score=_NUMBER,
        satisfaction_rating=_TEXT,
    ),
    "team_changes": _schema(
        change_id=_WHOLE,
        agent_id=_TEXT,
        team=_TEXT,
        effective_from=_TEXT,
        recorded_at=_INSTANT,
    ),
    "stop_words": _schema(word=_TEXT),
}

# The full exports that make up the warehouse's raw layer.
RAW_TABLES = ("agents", "agent_team_history", "customers", "tickets", "ticket_comments")

TICKET_ML_SCORES = _schema(
    ticket_id=_TEXT,
    predicted_category=_TEXT,
    category_confidence=_NUMBER,
    escalation_probability=_NUMBER,
    escalation_prediction=_WHOLE,
    escalation_risk_tier=_TEXT,
    scored_at=_INSTANT,
)


def id_column(table: str) -> str:
    """Return the name of a landing table's primary key column."""
    return LANDING_SCHEMAS[table].names[0]


def enforce_schema(df: DataFrame, expected_schema: StructType, table: str) -> DataFrame:
    """Select the schema's columns in order, without casting. Raise ``SchemaError`` on mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(
            f"{table} does not match its declared schema: {'; '.join(errors)}"
        )
    return df.select(expected_schema.names)
