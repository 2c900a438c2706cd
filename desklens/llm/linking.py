"""Find the connected members of each group without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from desklens.llm.arrays import find_run_bounds
from desklens.llm.components import LinkPredicate, find_local_roots
from desklens.llm.corpus import KEY_TYPE
from desklens.llm.groups import all_salts, deterministic_salt, with_group_aggregates
from desklens.llm.tasks import Columns, map_groups, store

#: Takes payloads and returns a mask of those that could be linked, plus a predicate to test links.
Comparator = Callable[[list[bytes]], tuple[np.ndarray, LinkPredicate]]

CELL_BYTES = 4 * 1024**2

_CELL_MEMBERS = 2048


def build_spanning_edges(
    members_df: DataFrame,
    payloads_df: DataFrame,
    comparer: Comparator,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return edges that yield the same connected components as all linked pairs within groups.

    ``members_df`` has ``group``, ``node`` and ``n_bytes``, the size of the node's single row in
    ``payloads_df`` (``node``, ``payload``). Each group is hash-partitioned into cells, with its
    leader replicated to every cell, and a task links one cell at a time. This fully resolves small
    groups. In a large group of near duplicates it connects almost every member to the leader, which
    is chosen by hash and so is rarely an outlier. A second pass splits only the members not yet
    connected to the leader into buckets (``team``) and compares them with the rest of the group.
    Cells and buckets hold at most about ``cell_bytes`` bytes and ``_CELL_MEMBERS`` members,
    regardless of group size.
    """

    def count_buckets(n_bytes: Column) -> Column:
        by_size = F.sum(n_bytes) / cell_bytes
        by_count = count(n_bytes) / _CELL_MEMBERS
        return least(ceil(greatest(by_size, by_count)), count(n_bytes))

    sized_df = with_group_aggregates(
        members_df,
        ["group"],
        ["node"],
        size=count("*"),
        leader=F.min(struct(xxhash64("node"), "node"))["node"],
        cells=count_buckets(col("n_bytes")),
    )
    node_cell = deterministic_salt(col("cells"), "node")
    all_cells = all_salts(col("cells"))
    cells = when(col("node") == col("leader"), all_cells).otherwise(array(node_cell))
    assigned_df = (
        sized_df.filter("size > 1")
        .join(payloads_df, "node")
        .withColumn("cell", explode(cells))
    )
    first_pass_df = store(
        _merge_components(
            assigned_df.withColumn("root", col("node")), ["group", "cell"], comparer
        )
    )
    edges_df = first_pass_df.select("node", "root")

    multi_cell_df = first_pass_df.filter("cells > 1 AND node != leader")
    is_unmatched = col("root") != col("leader")
    if multi_cell_df.filter(is_unmatched).count() == 0:
        return edges_df
    num_buckets = count_buckets(when(is_unmatched, col("n_bytes")))
    unresolved_df = with_group_aggregates(
        multi_cell_df, ["group"], ["node"], teams=num_buckets
    ).filter("teams > 0")
    candidates_df = unresolved_df.withColumns(
        {"cell": node_cell, "team": explode(all_salts(col("teams")))}
    )
    unmatched_df = unresolved_df.filter(is_unmatched).withColumns(
        {
            "cell": explode(all_cells),
            "team": deterministic_salt(col("teams"), "node", "group"),
        }
    )
    second_pass_df = _merge_components(
        candidates_df.unionByName(unmatched_df), ["group", "cell", "team"], comparer
    )
    return edges_df.union(second_pass_df.select("node", "root"))


def _merge_components(
    df: DataFrame, keys: list[str], comparer: Comparator
) -> DataFrame:
    """Merge linked components among the rows that share ``keys``.

    The output ``node`` is the input ``root``, and the output ``root`` is the first root connected
    to it. Rows are ordered by root, except that the leader sorts first in a multi-cell group.
    """
    carried = ["group", "cells", "leader", "n_bytes"]
    schema = (
        f"group long, cells long, leader {KEY_TYPE}, n_bytes long, "
        f"node {KEY_TYPE}, root {KEY_TYPE}, payload binary"
    )
    sorts_after_leader = expr("cells > 1 AND root != leader").alias("follows")
    input_df = df.select(
        *dict.fromkeys([*keys, *carried]), sorts_after_leader, "root", "payload"
    )
    merge_func = partial(_merge_cell_components, carried=carried, comparer=comparer)
    return map_groups(input_df, keys, merge_func, schema, order_by=["follows", "root"])


def _merge_cell_components(
    batch: pa.RecordBatch, cells: list[slice], carried: list[str], comparer: Comparator
) -> Iterator[Columns]:
    bounds = find_run_bounds(*(field.to_numpy() for field in batch["root"].flatten()))
    initial_roots = np.repeat(bounds[:-1], np.diff(bounds))
    payloads = batch["payload"].to_pylist()
    roots = np.empty(len(batch), np.int64)
    for cell in cells:
        eligible, is_linked = comparer(payloads[cell])
        roots[cell] = cell.start + find_local_roots(
            initial_roots[cell], np.flatnonzero(eligible), is_linked
        )
    is_multi_cell = batch["cells"].to_numpy() > 1
    yield {name: batch[name] for name in carried} | {
        "node": batch["root"],
        "root": batch["root"].take(roots),
        "payload": [
            payload if keep else None for payload, keep in zip(payloads, is_multi_cell)
        ],
    }
