"""Bin packing of document pieces into training sequences with the sum-of-squares algorithm (Csirik et al., 2006)."""

from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from estate_analytics.llm.documents import unique_column_name
from estate_analytics.operators.joins import spread
from estate_analytics.sources.workspace import materialize

# Average size of a batch packed by one task. At this size, well under 0.1% of the sequences are wasted.
SEQUENCES_PER_BATCH = 2_048
PIECES_PER_BATCH = 100_000


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, lot_sequences: int = SEQUENCES_PER_BATCH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, so that no sequence exceeds ``capacity``.

    Pieces in a sequence are contiguous from offset 0 and are never split. Every row is assigned its own position,
    including duplicates. Raises ``ValueError`` if a length is null, below 1 or above the capacity.

    The algorithm is sequential, so pieces are hash-partitioned into batches of about ``lot_sequences`` sequences,
    each with the corpus's length distribution, and each batch is packed by one task. The row ids that determine the
    batches are materialized and packing is deterministic, so a retried task produces the same assignments.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    batch_col = unique_column_name(pieces, "lot")
    totals = Observation()
    observed = pieces.observe(
        totals,
        count("*").alias("pieces"),
        count_if(col("length").between(1, capacity)).alias("fitting"),
        F.sum("length").alias("tokens"),
    )
    pieces_with_ids = materialize(
        observed.withColumn(row_id_col, monotonically_increasing_id())
    )
    if totals.get["fitting"] < totals.get["pieces"]:
        raise ValueError(f"every length must be from 1 to {capacity}")
    batch_count = ceil(
        max(
            1,
            (totals.get["tokens"] or 0) / (capacity * lot_sequences),
            totals.get["pieces"] / PIECES_PER_BATCH,
        )
    )

    def pack_batch(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), (row_id_col, "ascending")])
        bins, offsets = pack_sum_of_squares(table["length"].to_pylist(), capacity)
        # Use the row id of each sequence's first piece as the sequence id, since it is unique across batches.
        sequence_ids = table[row_id_col].filter(pa.array(offsets == 0)).take(bins)
        return table.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    batched = spread(
        pieces_with_ids.withColumn(
            batch_col, pmod(xxhash64(row_id_col), lit(batch_count))
        ),
        batch_col,
    )
    schema = batched.withColumns(
        {"sequence_id": col(row_id_col), "offset": col(row_id_col)}
    ).schema
    return (
        batched.groupBy(batch_col)
        .applyInArrow(pack_batch, schema)
        .drop(row_id_col, batch_col)
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return each item's bin (numbered in order of creation) and offset.

    Let N(g) be the number of open bins with remaining gap g. Each item goes into the bin that minimizes the sum of
    N(g)^2, with ties broken by best fit. This keeps a range of gap sizes available for later items. A bin is closed
    once even the smallest item no longer fits. A new bin is opened only if no open bin has room: without this
    restriction, the algorithm wastes up to a third of the bins when many lengths are equal, as with duplicates.
    """
    min_length = min(lengths, default=1)
    gap_counts = np.zeros(capacity, np.int32)
    open_bins: dict[int, list[int]] = defaultdict(list)
    bins, offsets, bin_count = [], [], 0
    for length in lengths:
        remainders = np.flatnonzero(gap_counts[length:])
        if len(remainders):
            # Change in the sum of squares: N(new gap) increases by 1 unless the bin closes; N(old gap) decreases by 1.
            cost_delta = (2 * gap_counts[remainders] + 1) * (
                remainders >= min_length
            ) - (2 * gap_counts[remainders + length] - 1)
            gap = int(remainders[cost_delta.argmin()]) + length
            gap_counts[gap] -= 1
            bin_id = open_bins[gap].pop()
        else:
            gap = capacity
            bin_id = bin_count
            bin_count = bin_count + 1
        bins.append(bin_id)
        offsets.append(capacity - gap)
        if gap - length >= min_length:
            gap_counts[gap - length] += 1
            open_bins[gap - length].append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
