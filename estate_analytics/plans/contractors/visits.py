"""Daily scheduling of building visits for contractor crews."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from estate_analytics.functions.periods import shift_months
from estate_analytics.operators.joins import lookup_join, union_all
from estate_analytics.operators.ordering import running_totals
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

RECENT_MONTHS = 3
BUILDINGS_PER_CHUNK = 200


def estimate_monthly_jobs(
    bill: DataFrame,
    service: DataFrame,
    contractor: DataFrame,
    apartment: DataFrame,
    building: DataFrame,
    as_of: date,
) -> DataFrame:
    """Estimate monthly ``jobs`` per contractor and building as the average bill count over recent months.

    Fractional remainders carry over to the next building, so only the contractor's total is rounded up. Buildings
    whose share rounds to zero are dropped.
    """
    start = shift_months(as_of, -RECENT_MONTHS)
    end = shift_months(as_of, 0)
    recent_bills = facts.normalize_bill_keys(
        bill.filter(col("bill_date").between(start, end - timedelta(1)))
    )
    apartments = facts.filter_apartments_with_building(apartment, building).select(
        "apartment_key", "building_id"
    )
    bill_counts = (
        lookup_join(recent_bills, apartments, "apartment_key")
        .groupBy("building_id", "service_key")
        .count()
    )
    by_building = (
        lookup_join(
            bill_counts,
            facts.service_terms(service, contractor, "inner"),
            "service_key",
        )
        .groupBy("contractor_id", "contract_end", "building_id")
        .agg(F.sum("count").alias("bills"), F.hash("building_id").alias("lot"))
    )
    # Order buildings by hash; the top 12 bits give 4,096 evenly sized bands.
    cumulative_bills = running_totals(
        materialize(by_building),
        {"so_far": col("bills")},
        order_by=["lot", "building_id"],
        band=shiftright("lot", 20),
        within=["contractor_id"],
    )
    jobs_expr = f"ceil(so_far / {RECENT_MONTHS}) - ceil((so_far - bills) / {RECENT_MONTHS}) AS jobs"
    return cumulative_bills.selectExpr(
        "contractor_id", "contract_end", "building_id", jobs_expr
    ).filter("jobs > 0")


def plan_visits(
    demand: DataFrame, start_date: date, days: int = 28, jobs_per_shift: int = 8
) -> DataFrame:
    """Distribute each contractor's expected jobs across crews and the weekdays on which its contract is active.

    Returns ``contractor_id``, ``visit_date``, ``crew``, ``building_id`` and ``jobs``. Jobs with no available working
    day are returned with a null date and crew so they can be reassigned.

    Each building gets as many full shifts as it can fill, plus one unsplit visit for the remainder, which minimizes
    trips. The remainders are packed into shifts using first-fit decreasing, which needs at most about 11/9 of the
    optimal shift count. Each contractor's start day is offset by a hash of its ID so that small contractors are not
    all scheduled on the first day.
    """
    weekdays = [
        day
        for day in (start_date + timedelta(n) for n in range(days))
        if day.weekday() < 5
    ]
    available_days = F.filter(
        lit(weekdays).cast("array<date>"), lambda day: day < col("contract_end")
    )
    building_demand = materialize(demand)
    day_count = F.size(available_days)
    shifts = running_totals(
        materialize(
            _pack_shifts(building_demand.filter(day_count > 0), jobs_per_shift)
        ),
        {"shift": lit(1)},
        order_by=["lot", desc("visits"), "turn"],
        band=col("lot"),
        within=["contractor_id"],
    )
    day_index = pmod(col("shift") + F.hash("contractor_id"), day_count).cast("int")
    scheduled_visits = shifts.select(
        "contractor_id",
        get(available_days, day_index).alias("visit_date"),
        ceil(col("shift") / day_count).alias("crew"),
        inline("visits"),
    )
    return union_all(
        [scheduled_visits, building_demand.filter(day_count == 0).drop("contract_end")]
    )


def _pack_shifts(demand: DataFrame, capacity: int) -> DataFrame:
    """Return one row per shift with its ``visits``. Large contractors are packed in chunks to limit group size."""
    chunk_counts = demand.groupBy("contractor_id").agg(
        ceil(count("*") / BUILDINGS_PER_CHUNK).alias("lots")
    )
    chunked = lookup_join(demand, chunk_counts, "contractor_id").withColumn(
        "lot", pmod(xxhash64("building_id"), "lots")
    )
    chunk_keys = ["contractor_id", "contract_end", "lot"]
    full_shifts = chunked.filter(col("jobs") >= capacity).select(
        *chunk_keys,
        explode(sequence(lit(1), floor(col("jobs") / capacity))).alias("turn"),
        array(struct("building_id", lit(capacity).cast("bigint").alias("jobs"))).alias(
            "visits"
        ),
    )
    remainders = (
        chunked.withColumn("jobs", col("jobs") % capacity)
        .filter("jobs > 0")
        .groupBy(*chunk_keys)
    )
    sorted_remainders = remainders.agg(
        sort_array(collect_list(struct("jobs", "building_id")), asc=False).alias(
            "queue"
        )
    )
    packed = sorted_remainders.withColumn(
        "turn", _first_fit(col("queue.jobs"), capacity)
    )
    visits_by_shift = packed.select(
        *chunk_keys, inline(arrays_zip("queue", "turn"))
    ).groupBy(*chunk_keys, "turn")
    return full_shifts.union(
        visits_by_shift.agg(
            sort_array(collect_list(struct("queue.building_id", "queue.jobs")))
        )
    )


def _first_fit(sizes: Column, capacity: int) -> Column:
    """Return the 1-based bin index of each item in ``sizes`` using first-fit bin packing."""

    def assign_bin(state: Column, size: Column) -> Column:
        first_fit_bin = array_position(
            transform(state["loads"], lambda load: load + size <= capacity), True
        )

        def add_to_bin(bin_index: Column) -> Column:
            loads = transform(
                state["loads"],
                lambda load, i: when(i + 1 == bin_index, load + size).otherwise(load),
            )
            return struct(
                loads.alias("loads"),
                array_append(state["bins"], bin_index).alias("bins"),
            )

        return transform(array(first_fit_bin), add_to_bin)[0]

    initial_state = struct(array_repeat(lit(0), F.size(sizes)), array())
    return aggregate(
        sizes,
        initial_state.cast("struct<loads array<bigint>, bins array<bigint>>"),
        assign_bin,
    )["bins"]
