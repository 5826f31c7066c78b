"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016)."""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import count
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

DEFAULT_SLOTS = 65_537
# Limits the broadcast lookup table to a few megabytes.
MAX_SLOTS = 1_048_583


def build_lookup_table(
    shards: int | Mapping[int, int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count or a mapping of shard id to integer weight.

    Slots are assigned by weighted round-robin: in each round, a shard takes as many free slots as its weight, in the
    order of its own permutation. Shards of equal weight therefore get the same number of slots, to within one round.
    A permutation depends only on the shard id, so adding or removing a shard reassigns very few other slots.
    """
    weights = (
        dict.fromkeys(range(shards), 1)
        if isinstance(shards, int)
        else dict(sorted(shards.items()))
    )
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > slots:
        raise ValueError(
            "there must be a shard, and weights must be positive and add up to no more than the slots"
        )
    permutations = {shard: _slot_permutation(shard, slots) for shard in weights}
    schedule = [shard for shard, weight in weights.items() for _ in range(weight)]
    slot_to_shard: dict[int, int] = {}
    for i in range(slots):
        shard = schedule[i % len(schedule)]
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: int | Mapping[int, int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column, hashed from ``key``, and the ``shard`` that the slot maps to.

    Uses a broadcast join with one probe per row and no shuffle. Rows with equal keys share a shard, as do all rows
    with a null key. Document text does not affect the assignment.
    """
    shard_ids = split(
        lit(",".join(map(str, build_lookup_table(shards, slots)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_ids).alias("slot", "shard")
    )
    # Cast to string so that an id hashes to the same slot regardless of its integer width.
    slot = pmod(xxhash64(df[key].cast("string")), lit(slots)).cast("int")
    return df.drop("slot", "shard").join(
        broadcast(lookup_df), lookup_df["slot"] == slot, "left"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new ``path`` as Parquet, partitioned by shard.

    The rebalance hint lets multiple tasks write a shard that is skewed by a hot key.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. The slot count is prime, so any stride visits every slot."""
    stride, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), slots
    )
    return (slot % slots for slot in count(offset, stride % (slots - 1) + 1))
