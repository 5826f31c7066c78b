"""Daily time slots of recreation rooms. Times are seconds since midnight, and end times are exclusive.

Window functions run over a building's distinct times of day, so a partition has at most one row per second of the day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, struct, zeroifnull

from estate_analytics.functions.keys import replace_with_join_keys
from estate_analytics.functions.parsing import parse_text_columns
from estate_analytics.functions.periods import SECONDS_PER_DAY
from estate_analytics.model import RECREATION_ROOM
from estate_analytics.operators.graph import find_roots
from estate_analytics.operators.joins import lookup_join, tiled_join
from estate_analytics.operators.numbering import number_rows
from estate_analytics.sources.workspace import materialize

SLOT_COLUMNS = ["building_id", "room_key", "start_time", "end_time"]
PERIOD_SECONDS = 1800


def slots(room: DataFrame) -> DataFrame:
    """Drop incomplete slots and deduplicate the rest, keeping the maximum occupancy as ``places``."""
    valid_slots = replace_with_join_keys(
        parse_text_columns(room, RECREATION_ROOM), "room_no"
    ).dropna(subset=SLOT_COLUMNS)
    return valid_slots.groupBy(*SLOT_COLUMNS).agg(
        zeroifnull(F.max("occupancy")).cast("bigint").alias("places")
    )


def _get_daytime_slots(room: DataFrame) -> DataFrame:
    return slots(room).filter("start_time < end_time").select(*SLOT_COLUMNS)


def find_slot_overlaps(room: DataFrame) -> DataFrame:
    """Return all pairs of overlapping slots within a building, with the earlier slot first.

    Two slots overlap when the later one starts before the earlier one ends, so each slot is joined only to slots that
    start in one of the half-hour buckets it spans. Slots that cross midnight are excluded.
    """
    daytime_slots = _get_daytime_slots(room).withColumn(
        "slot", struct("start_time", "end_time", "room_key")
    )
    first_bucket = f"start_time DIV {PERIOD_SECONDS}"
    last_bucket = f"(end_time - 1) DIV {PERIOD_SECONDS}"
    active_slots = daytime_slots.selectExpr(
        "building_id",
        f"explode(sequence({first_bucket}, {last_bucket})) AS period",
        "slot AS a",
    )
    starting_slots = daytime_slots.selectExpr(
        "building_id", f"{first_bucket} AS period", "slot AS b"
    )
    return (
        tiled_join(active_slots, starting_slots, ["building_id", "period"])
        .filter("a < b AND b.start_time < a.end_time")
        .selectExpr(
            "building_id",
            "a.room_key AS room_a",
            "a.start_time AS start_a",
            "a.end_time AS end_a",
            "b.room_key AS room_b",
            "b.start_time AS start_b",
            "b.end_time AS end_b",
            "least(a.end_time, b.end_time) - b.start_time AS overlap_seconds",
            "a.room_key = b.room_key AS same_room",
        )
    )


def build_capacity_timeline(room: DataFrame, building: DataFrame) -> DataFrame:
    """Split each building's day into maximal intervals with a constant open slot count and capacity.

    A slot whose end time precedes its start time crosses midnight, so it counts as open at the start of the day.
    """
    deltas = (
        slots(room)
        .filter("start_time != end_time")
        .selectExpr(
            "building_id",
            """stack(3,
            start_time, 1, places,
            end_time, -1, -places,
            0, int(end_time < start_time), if(end_time < start_time, places, 0)
        ) AS (from_second, open_slots, places)""",
        )
    )
    net_deltas = (
        deltas.union(building.selectExpr("building_id", "0", "0", "0"))
        .groupBy("building_id", "from_second")
        .agg(F.sum("open_slots").alias("open_slots"), F.sum("places").alias("places"))
        .filter("from_second = 0 OR open_slots != 0 OR places != 0")
    )
    window = Window.partitionBy("building_id").orderBy("from_second")
    return net_deltas.join(building, "building_id", "left_semi").select(
        "building_id",
        "from_second",
        lead("from_second", default=SECONDS_PER_DAY).over(window).alias("to_second"),
        F.sum("open_slots").over(window).alias("open_slots"),
        F.sum("places").over(window).alias("places"),
    )


def pack_slots(room: DataFrame) -> DataFrame:
    """Assign each building's daytime slots to the minimum number of rooms, ``rooms_needed``, keeping their times.

    Greedy interval partitioning would process each building sequentially in one task. This computes the same result
    in parallel: with k rooms, the first k slots to start each get a new room, and the i-th slot to start reuses the
    room of the (i - k)-th to end. That room is free by then because at most k slots run concurrently. Following
    these links back to the root gives each slot's room.
    """
    daytime_slots = materialize(_get_daytime_slots(room))
    by_start = number_rows(
        daytime_slots, "node", ["building_id", "start_time", "end_time", "room_key"]
    )
    numbered_slots = number_rows(
        by_start, "end_place", ["building_id", "end_time", "node"]
    )
    # Both orderings sort by building first, so a building has the same row number range in each.
    first_nodes = numbered_slots.groupBy("building_id").agg(
        F.min("node").alias("first_node")
    )
    nodes = materialize(
        lookup_join(
            numbered_slots,
            _count_rooms_needed(daytime_slots).join(first_nodes, "building_id"),
            "building_id",
        )
    )
    parent_positions = nodes.selectExpr(
        "node",
        "if(node - rooms_needed >= first_node, node - rooms_needed, NULL) AS end_place",
    )
    edges = lookup_join(
        parent_positions,
        nodes.selectExpr("end_place", "node AS parent"),
        "end_place",
        "left",
    )
    return nodes.join(find_roots(edges), "node").selectExpr(
        "building_id",
        "room_key",
        "start_time AS start_second",
        "end_time AS end_second",
        "int(rooms_needed) AS rooms_needed",
        "int(root - first_node + 1) AS packed_room",
    )


def _count_rooms_needed(daytime_slots: DataFrame) -> DataFrame:
    deltas = daytime_slots.selectExpr(
        "building_id", "stack(2, start_time, 1, end_time, -1) AS (second, change)"
    )
    running_total = F.sum(F.sum("change")).over(
        Window.partitionBy("building_id").orderBy("second")
    )
    concurrency = deltas.groupBy("building_id", "second").agg(
        running_total.alias("running")
    )
    return concurrency.groupBy("building_id").agg(
        F.max("running").alias("rooms_needed")
    )
