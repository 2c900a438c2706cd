"""SCD Type 2 team history: building periods, merging team changes and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    unix_date,
    when,
)

from desklens.functions.numeric import rounded_percent
from desklens.operators.bounded import collect_bounded
from desklens.operators.groups import last_per_key
from desklens.operators.joins import skew_safe_join
from desklens.operators.marts import current_agents
from desklens.sources.scratch import materialize

_PERIOD_KEY = ("agent_id", "effective_from")

# Calendar blocks span 2 ** level days. The largest exceeds any date's distance from the Unix epoch.
_LEVELS = 23
_SENTINEL_DAY = 2 ** (_LEVELS - 1)
# A ticket is compared only with intervals that overlap its bucket of 2 ** _BUCKET_LEVEL days.
_BUCKET_LEVEL = 6


def team_timeline(agents: DataFrame, history: DataFrame) -> DataFrame:
    """Split each known agent's history into contiguous, non-overlapping intervals.

    Each interval covers ``[valid_from, valid_to)``; the first has no start and the last no end. It
    holds the effective period, if any, and the agent's current team. Overlapping periods are
    resolved by latest start date, then highest ``history_id``, so that every ticket matches
    exactly one row.

    To avoid a range join, each period is decomposed into a few power-of-two calendar blocks. Each
    block keeps its latest period, and each date is equi-joined to its enclosing block per level.
    """
    start = col("effective_from")
    end = col("effective_to")
    day = col("valid_from")
    agent_ids = agents.select("agent_id")
    periods = skew_safe_join(
        history, agent_ids, "agent_id", spread_by="history_id", how="semi"
    )
    latest_per_block = (
        periods.select("*", explode(_covering_blocks(start, end)).alias("block"))
        .groupBy("agent_id", "block")
        .agg(F.max(struct(start, "history_id", "team")).alias("period"))
    )
    boundaries = explode(array(lit(None), start, end)).alias("valid_from")
    day_blocks = _map_levels(
        lambda level: _block_id(level, _block_number(unix_date(day), level))
    )
    current_teams = current_agents(agents, history).select("agent_id", "assigned_team")
    return (
        periods.select("agent_id", boundaries)
        .distinct()
        .withColumn("block", explode(day_blocks))
        .join(latest_per_block, ["agent_id", "block"], "left")
        .groupBy("agent_id", day)
        .agg(F.max("period").alias("period"))
        .join(current_teams, "agent_id", "left")
        .select(
            "agent_id",
            day,
            lead(day)
            .over(Window.partitionBy("agent_id").orderBy(day))
            .alias("valid_to"),
            "period.history_id",
            col("period.team").alias("team_at_ticket"),
            col("assigned_team").alias("current_team"),
        )
    )


def tickets_team_asof(facts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return each ticket with its agent's current team and team as of the ticket date."""
    tickets = facts.select("ticket_id", "agent_id", "ticket_date")
    team_differs = col("team_at_ticket") != col("current_team")
    return _with_teams(tickets, timeline).withColumn("team_differs", team_differs)


def team_breach_current_vs_asof(facts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compute each team's ticket volume and breach rate by current and point-in-time membership."""
    pair_counts = (
        _with_teams(
            facts.select("ticket_id", "agent_id", "ticket_date", "sla_breached"),
            timeline,
        )
        .groupBy("current_team", "team_at_ticket")
        .agg(count("*").alias("tickets"), count_if("sla_breached").alias("breached"))
    )
    unpivoted = pair_counts.unpivot(
        ["tickets", "breached"],
        [col("current_team").alias("current"), col("team_at_ticket").alias("asof")],
        "role",
        "team",
    )

    def build_measures(role: str) -> list[Column]:
        tickets, breached = (
            F.sum(when(col("role") == role, col(name)).otherwise(0))
            for name in ("tickets", "breached")
        )
        breach_rate = rounded_percent(breached, tickets)
        return [
            tickets.alias(f"{role}_tickets"),
            breach_rate.alias(f"{role}_breach_rate"),
        ]

    return unpivoted.groupBy("team").agg(
        *build_measures("current"), *build_measures("asof")
    )


def periods_from_changes(changes: DataFrame) -> DataFrame:
    """Convert staged team changes to validity periods, keeping the latest per agent and day."""
    valid_changes = filter_valid_changes(changes).select(
        *_PERIOD_KEY, "change_id", "team"
    )
    return _derive_period_ends(last_per_key(valid_changes, _PERIOD_KEY, ["change_id"]))


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the staged team changes that have an effective date."""
    return changes.filter(col("effective_from").isNotNull())


def to_mergeable_history(history: DataFrame) -> DataFrame:
    """Convert staged history to the ``merge_changes`` schema, tagging each row with its origin."""
    return history.select(
        lit("history").alias("origin"),
        col("history_id").alias("source_id"),
        "agent_id",
        "team",
        "effective_from",
        "effective_to",
        "is_current",
    )


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge staged team changes, including backdated ones, into ``to_mergeable_history`` output.

    Periods are rebuilt only for agents with changes; other rows and rows with a null start date
    pass through. For the same agent and day, a change overrides an original history row and the
    highest ``change_id`` takes precedence. The merge is idempotent and independent of batching
    and arrival order.
    """
    updates = filter_valid_changes(changes).select(
        lit("change").alias("origin"),
        col("change_id").cast("string").alias("source_id"),
        "agent_id",
        "team",
        "effective_from",
    )
    changed_agents = updates.select("agent_id", lit(True).alias("moved")).distinct()
    flagged = skew_safe_join(stored, changed_agents, "agent_id", spread_by="source_id")
    needs_rebuild = col("moved").isNotNull() & col("effective_from").isNotNull()

    change_id = when(col("origin") == "change", col("source_id").try_cast("bigint"))
    candidates = (
        flagged.filter(needs_rebuild).select(updates.columns).unionByName(updates)
    )
    latest = last_per_key(candidates, _PERIOD_KEY, [change_id, "source_id"])
    return (
        flagged.filter(~needs_rebuild)
        .select(stored.columns)
        .unionByName(_derive_period_ends(latest))
    )


def _derive_period_ends(periods: DataFrame) -> DataFrame:
    """End each period at the start of the next. Expects at most one row per agent and day."""
    agent_window = Window.partitionBy("agent_id").orderBy("effective_from")
    next_start = lead("effective_from").over(agent_window)
    return periods.withColumns(
        {"effective_to": next_start, "is_current": next_start.isNull()}
    )


def _block_id(level: Column, block_number: Column) -> Column:
    return block_number * _LEVELS + level


def _block_number(epoch_day: Column, level: Column) -> Column:
    return call_function("shiftright", epoch_day, level)


def _map_levels(func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(0), lit(_LEVELS - 1)), func)


def _covering_blocks(start: Column, end: Column) -> Column:
    """Return IDs of blocks covering a period: the first and last fully contained at each level."""

    def get_boundary_blocks(level: Column) -> Column:
        first = _block_number(unix_date(start) - 1, level) + 1
        last = _block_number(coalesce(unix_date(end), lit(_SENTINEL_DAY)), level) - 1
        block_ids = array(_block_id(level, first), _block_id(level, last))
        return when(first <= last, block_ids).otherwise(array())

    return flatten(_map_levels(get_boundary_blocks))


def _bucket(day: Column) -> Column:
    return shiftright(coalesce(unix_date(day), lit(-_SENTINEL_DAY)), _BUCKET_LEVEL)


def _with_teams(tickets: DataFrame, timeline: DataFrame) -> DataFrame:
    """Join tickets to timeline intervals. A null date matches the first, which has no period."""
    day = col("ticket_date")
    start = col("valid_from")
    end = col("valid_to")
    ticket_buckets = collect_bounded(
        tickets.select(_bucket(day)).distinct(), "calendar buckets"
    )
    overlapping = F.filter(
        lit([bucket for (bucket,) in ticket_buckets]).cast("array<int>"),
        lambda bucket: (_bucket(start) <= bucket)
        & (end.isNull() | (bucket <= _bucket(end))),
    )
    join_key = concat("agent_id", lit("@"), "bucket")
    intervals = materialize(
        timeline.withColumn("bucket", explode(overlapping))
        .withColumn("bucket", join_key)
        .drop("agent_id")
    )
    bucketed = tickets.withColumn("bucket", _bucket(day)).withColumn("bucket", join_key)
    in_range = (start.isNull() | (start <= day)) & (
        end.isNull() | day.isNull() | (day < end)
    )
    joined = skew_safe_join(
        bucketed, intervals, "bucket", spread_by="ticket_id", where=in_range
    )
    return joined.drop("bucket", "valid_from", "valid_to")
