"""Daily vehicle routing of open work orders for each contractor's crews."""

import sys
from datetime import date, timedelta
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    ceil,
    col,
    floor,
    get,
    hypot,
    isnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from estate_analytics.functions.keys import replace_with_join_keys
from estate_analytics.operators.joins import lookup_join, spread, union_all
from estate_analytics.operators.ordering import running_totals
from estate_analytics.plans import facts
from estate_analytics.sources.workspace import materialize

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRES_PER_MINUTE = 500
ORDERS_PER_SECTOR = 200
BANDS_PER_RADIAN = 50


def enrich_orders(
    order: DataFrame,
    apartment: DataFrame,
    service: DataFrame,
    contractor: DataFrame,
    site: DataFrame,
    depot: DataFrame,
) -> DataFrame:
    """Return each order's contractor, crew ``minutes`` and ``east``/``north`` offset from the depot in metres."""
    apartment_sites = lookup_join(
        facts.with_apartment_key(apartment), site, "building_id", "left"
    )
    depots = replace_with_join_keys(depot, "contractor_id").withColumnsRenamed(
        {"x_m": "depot_x", "y_m": "depot_y"}
    )
    service_depots = lookup_join(
        facts.service_terms(service, contractor, "inner"),
        depots,
        "contractor_key",
        "left",
    )
    order_sites = lookup_join(
        replace_with_join_keys(order, "apartment_no", "service_id"),
        apartment_sites,
        "apartment_key",
        "left",
    )
    return lookup_join(order_sites, service_depots, "service_key", "left").selectExpr(
        "order_id",
        "contractor_id",
        "contract_end",
        "building_id",
        "if(work_minutes > 0 AND crew_size > 0, ceil(work_minutes / crew_size), NULL) AS minutes",
        "double(x_m) - depot_x AS east",
        "double(y_m) - depot_y AS north",
    )


def plan_routes(
    orders: DataFrame, start_date: date, days: int = 20, shift_minutes: int = 480
) -> DataFrame:
    """Assign each order from :func:`enrich_orders` a ``visit_date``, a ``crew`` and start and end times.

    Times are minutes since leaving the depot. Crews travel in straight lines and must return within their shift.
    If an order cannot be scheduled, ``status`` holds the reason. Orders are partitioned into sectors around the depot
    with the sweep algorithm (Gillett and Miller, 1974), so large contractors are routed in parallel. Routes are then
    assigned round-robin to the weekdays on which the contract is active.
    """
    weekdays = (
        day for day in (start_date + timedelta(n) for n in count()) if day.weekday() < 5
    )
    available_days = F.filter(
        lit(list(islice(weekdays, days))), lambda day: day < col("contract_end")
    )
    classified_orders = materialize(
        orders.withColumn(
            "status", _planning_status(size(available_days), shift_minutes)
        )
    )
    stops = materialize(
        _assign_route_stops(
            classified_orders.filter("status = 'planned'"), shift_minutes
        )
    )
    routes = running_totals(
        stops.select("contractor_id", "sector", "route").distinct(),
        {"shift": lit(1)},
        order_by=["sector", "route"],
        band=col("sector"),
        within=["contractor_id"],
    )
    day_index = pmod(col("shift") + F.hash("contractor_id"), size(available_days)).cast(
        "int"
    )
    scheduled_stops = lookup_join(
        stops, routes, ["contractor_id", "sector", "route"]
    ).withColumns(
        {
            "visit_date": get(available_days, day_index),
            "crew": ceil(col("shift") / size(available_days)),
        }
    )
    return union_all(
        [scheduled_stops, classified_orders.filter("status != 'planned'")]
    ).select(
        "order_id",
        "status",
        "contractor_id",
        "building_id",
        "visit_date",
        "crew",
        "start_minute",
        "end_minute",
    )


def _planning_status(available_day_count: Column, shift_minutes: int) -> Column:
    travel_minutes = ceil(hypot("east", "north") / METRES_PER_MINUTE)
    return (
        when(available_day_count == 0, "no_contract")
        .when(travel_minutes.isNull(), "no_location")
        .when(isnull("minutes"), "no_duration")
        .when(2 * travel_minutes + col("minutes") > shift_minutes, "exceeds_shift")
        .otherwise("planned")
    )


def _assign_route_stops(orders: DataFrame, shift_minutes: int) -> DataFrame:
    """Add each order's ``sector``, ``route`` within that sector, ``start_minute`` and ``end_minute``."""
    buildings = running_totals(
        orders.groupBy(
            "contractor_id", "building_id", atan2("north", "east").alias("bearing")
        ).count(),
        {"so_far": col("count")},
        order_by=["bearing", "building_id"],
        band=floor(col("bearing") * BANDS_PER_RADIAN),
        within=["contractor_id"],
    )
    # Hash orders across their building's range of sweep positions, so a skewed building is split across sectors.
    sweep_position = col("so_far") - pmod(xxhash64("order_id"), "count")
    orders_with_sector = lookup_join(
        orders, buildings, ["contractor_id", "building_id"]
    ).select(*orders.columns, ceil(sweep_position / ORDERS_PER_SECTOR).alias("sector"))
    route_columns = ["route", "start_minute", "end_minute"]

    def route_sector(sector: pa.Table) -> pa.Table:
        sector = sector.sort_by([("minutes", "descending"), ("order_id", "ascending")])
        coords = sector["east"].to_numpy() + 1j * sector["north"].to_numpy()
        for name, values in zip(
            route_columns,
            _solve_savings_routes(
                coords, sector["minutes"].to_numpy(), shift_minutes
            ).T,
        ):
            sector = sector.append_column(name, pa.array(values))
        return sector

    schema = orders_with_sector.withColumns(
        dict.fromkeys(route_columns, col("sector"))
    ).schema
    sector_keys = ["contractor_id", "sector"]
    return (
        spread(orders_with_sector, *sector_keys)
        .groupBy(*sector_keys)
        .applyInArrow(route_sector, schema)
    )


def _solve_savings_routes(
    coords: np.ndarray, work_minutes: np.ndarray, shift_minutes: int
) -> np.ndarray:
    """Return each job's route, start minute and end minute using the savings algorithm (Clarke and Wright, 1964).

    Each job starts on its own route. Routes are merged end to end in descending order of travel time saved, provided
    the merged route fits in a shift.
    """
    depot_minutes = np.ceil(abs(coords) / METRES_PER_MINUTE).astype(int)
    travel_minutes = np.ceil(abs(coords[:, None] - coords) / METRES_PER_MINUTE).astype(
        int
    )
    savings = depot_minutes[:, None] + depot_minutes - travel_minutes
    routes = {job: [job] for job in range(len(coords))}
    route_ids = np.arange(len(coords))
    durations = 2 * depot_minutes + work_minutes
    pairs = np.triu_indices(len(coords), 1)
    for i, j in np.transpose(pairs)[
        np.argsort(-savings[pairs], kind="stable")
    ].tolist():
        route_i, route_j = route_ids[i], route_ids[j]
        merged_duration = durations[route_i] + durations[route_j] - savings[i, j]
        if route_i == route_j or merged_duration > shift_minutes:
            continue
        head, tail = routes[route_i], routes[route_j]
        if i in (head[0], head[-1]) and j in (tail[0], tail[-1]):
            routes[route_i] = (
                head[:: 1 if head[-1] == i else -1]
                + routes.pop(route_j)[:: 1 if tail[0] == j else -1]
            )
            route_ids[tail], durations[route_i] = route_i, merged_duration
    schedule = np.zeros((len(coords), 3), np.int64)
    for route_id, jobs in routes.items():
        end_minutes = np.cumsum(
            [depot_minutes[jobs[0]], *travel_minutes[jobs[:-1], jobs[1:]]]
            + work_minutes[jobs]
        )
        schedule[jobs] = np.column_stack(
            [
                np.full(len(jobs), route_id),
                end_minutes - work_minutes[jobs],
                end_minutes,
            ]
        )
    return schedule
