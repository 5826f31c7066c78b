"""Bitsets that store integers from 0 to 63 in a single bigint.

A bitset can track the months in which something was billed. It is fixed-size and supports partial aggregation before
the shuffle, so a query over adjacent months needs one hash aggregate instead of a window's two shuffles and a sort.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, lit


def bitset_agg(bit_index: Column) -> Column:
    """Aggregate the group's bit indices into a bitset."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    )


def count_members(
    bitset: Column | str, start: Column, offsets: Iterable[int]
) -> Column:
    """Count the set bits at the positions ``start + offset``."""
    shifted = call_function("shiftrightunsigned", bitset, start.cast("int"))
    return bit_count(shifted.bitwiseAND(sum(1 << offset for offset in offsets)))
