"""Incremental label propagation between members and groups, with cost proportional to the number of label changes."""

import logging
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from estate_analytics.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    union_all,
)
from estate_analytics.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_and_count,
)

log = logging.getLogger(__name__)

# Above this fraction of changed nodes on one side, rewriting all vote totals is cheaper than an incremental update.
LARGE_CHANGE_FRACTION = 0.02


def propagate_labels(edges: DataFrame, num_groups: int) -> DataFrame:
    """Return the converged ``label`` for each member, keyed by ``node``.

    ``edges`` has distinct ``member`` and ``group`` pairs with the group's positive integer ``weight``. Groups are
    numbered from 0, and each uses its ID as its initial label. Updates alternate: each member takes the label with the
    highest total weight among its groups, then each group takes its members' most common label. Ties go to the
    larger label.

    Only nodes whose label changed vote again, by retracting the old vote and adding the new one, so the many late
    iterations with few changes shuffle and write very little data.
    """
    candidates = edges.selectExpr("member AS node", "`group` AS label", "weight")
    initial_labels, num_members = materialize_and_count(
        candidates.groupBy("node").agg(
            _argmax_label("weight", num_groups).alias("label")
        )
    )
    # Record the initial label with zero weight so that any vote overrides it.
    initial_totals = initial_labels.selectExpr(
        "node", "label", "0L AS weight", "0L AS weight_before"
    )
    group_totals = _VoteTotals(
        edges.selectExpr("member", "`group`", "1L"),
        initial_totals.limit(0),
        num_members,
        num_groups,
    )
    member_totals = _VoteTotals(
        edges.select("group", "member", "weight"),
        initial_totals,
        num_groups,
        num_groups,
    )
    changes = initial_labels.selectExpr("*", "bigint(NULL) AS label_before")
    num_changed = num_members
    sides = cycle([group_totals, member_totals])
    while num_changed:
        changes, num_changed = next(sides).recount(changes, num_changed)
        log.info("%d nodes changed label", num_changed)
    return member_totals.labels()


class _VoteTotals:
    """Total vote ``weight`` per ``node`` and ``label`` for one side of the bipartite graph.

    Totals are the sum of a large, rarely rewritten base table and a small table of deltas since the last merge.
    """

    def __init__(
        self, edges: DataFrame, start: DataFrame, num_voters: int, num_labels: int
    ):
        self._links = edges.toDF("node", "receiver", "weight")
        self._voters = num_voters
        self._labels = num_labels
        self._merged = start
        self._corrections = start.limit(0)
        self._merges = IterationWorkspace(edges.sparkSession)
        self._passes = IterationWorkspace(edges.sparkSession)

    def recount(self, changes: DataFrame, num_changed: int) -> tuple[DataFrame, int]:
        """Apply the other side's label changes and return the resulting changes on this side and their count."""
        votes = lookup_join(self._links, changes, "node").selectExpr(
            "receiver",
            "stack(2, label, weight, label_before, -weight) AS (choice, gain)",
        )
        votes = votes.filter("choice IS NOT NULL").toDF("node", "label", "weight")
        with self._passes.next_pass():
            totals = (
                self._merge(votes)
                if num_changed > LARGE_CHANGE_FRACTION * self._voters
                else self._correct(votes)
            )
            node_labels = totals.groupBy("node").agg(
                _argmax_label("weight", self._labels).alias("label"),
                _argmax_label("weight_before", self._labels).alias("label_before"),
            )
            return materialize_and_count(
                node_labels.filter("label IS DISTINCT FROM label_before")
            )

    def labels(self) -> DataFrame:
        """Return the current label for each node."""
        totals = _sum_votes(self._merged, self._corrections)
        return totals.groupBy("node").agg(
            _argmax_label("weight", self._labels).alias("label")
        )

    def _merge(self, votes: DataFrame) -> DataFrame:
        """Merge the votes and pending deltas into the base table and return all totals."""
        with self._merges.next_pass():
            totals = materialize(_sum_votes(self._merged, self._corrections, votes))
        self._merged, self._corrections = _carry_forward_weights(totals), totals.limit(
            0
        )
        return totals

    def _correct(self, votes: DataFrame) -> DataFrame:
        """Add the votes to the pending deltas and return the totals for the affected nodes."""
        deltas = materialize(_sum_votes(self._corrections, votes))
        self._corrections = _carry_forward_weights(deltas)
        affected = deltas.filter("weight != zeroifnull(weight_before)")
        return _sum_votes(
            filter_by_batch_keys(union_all([self._merged, deltas]), affected, ["node"])
        )


def _sum_votes(*vote_dfs: DataFrame) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in ("weight", "weight_before"))
    return union_all(vote_dfs).groupBy("node", "label").agg(*sums)


def _carry_forward_weights(totals: DataFrame) -> DataFrame:
    return totals.filter("weight != 0").withColumn("weight_before", col("weight"))


def _argmax_label(weight_col: str, num_labels: int) -> Column:
    """Return an aggregate that selects the highest-weight label, breaking ties by the larger label.

    Packing the weight and label into one integer avoids a sort.
    """
    return F.max(col(weight_col) * num_labels + col("label")) % max(num_labels, 1)
