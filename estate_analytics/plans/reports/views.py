"""Standard reports registered as catalog views.

The views are defined in SQL, which Spark re-resolves on every read. A view created from a DataFrame would keep its
original file listing and go stale after the next insert.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from estate_analytics.model import TOTAL_TYPE
from estate_analytics.operators.joins import union_all
from estate_analytics.operators.ordering import (
    BUCKETS_PER_DOUBLING,
    MAX_BUCKET,
    MAX_TIER,
)
from estate_analytics.sources.database import Database
from estate_analytics.sources.workspace import materialize

log = logging.getLogger(__name__)

VIEW_TABLES = (
    "apartment",
    "contractor",
    "service",
    "monthly_bill",
    "person",
    "community_event",
    "event_attendee",
)


def _equi_join_condition(left: str, right: str) -> str:
    """Build an equi-join condition that always lets Spark split a skewed key. See ``lookup_join`` for details."""
    return f"{left} = {right} AND hash({left}) = hash({right})"


def _normalized_join_condition(left: str, right: str) -> str:
    return _equi_join_condition(f"lower(rtrim({left}))", f"lower(rtrim({right}))")


def _build_ranked_query(query: str, measure: str, alias: str) -> str:
    """Add a descending rank on ``measure`` to ``query``, computed per bucket as in ``rank_descending``."""
    magnitude = f"floor(signum(double({measure})) * log2(abs(double({measure})) + 1) * {BUCKETS_PER_DOUBLING})"
    return f"""
        WITH measured AS ({query}),
        ties AS (
            SELECT {measure}, count(*) AS tied, coalesce(-{magnitude}, {MAX_BUCKET}) AS band,
                   least(floor(band / {BUCKETS_PER_DOUBLING}), {MAX_TIER}) AS tier
            FROM measured GROUP BY {measure}
        ),
        bands AS (
            SELECT band, sum(size) OVER (PARTITION BY counted_in ORDER BY band NULLS FIRST) - size AS above
            FROM (
                SELECT band, size,
                       explode(if(band IS NULL, sequence(tier + 1, {MAX_TIER + 1}), array(tier))) AS counted_in
                FROM (SELECT tier, band, sum(tied) AS size FROM ties GROUP BY GROUPING SETS ((tier, band), (tier)))
            )
        ),
        ranks AS (
            SELECT {measure}, above + sum(tied) OVER (PARTITION BY t.band ORDER BY {measure} DESC) - tied + 1 AS {alias}
            FROM ties t JOIN bands b ON t.band = b.band
        )
        SELECT m.*, r.{alias}
        FROM measured m LEFT JOIN ranks r ON {_equi_join_condition(f"struct(m.{measure})", f"struct(r.{measure})")}
    """


_APARTMENT_TOTALS_SQL = f"""
    SELECT lower(rtrim(b.apartment_no)) AS apartment_key, coalesce(sum(s.cost), 0) AS total
    FROM {{db}}.monthly_bill b JOIN {{db}}.service s ON {_normalized_join_condition("b.service_id", "s.service_id")}
    GROUP BY 1
"""
# The detail and spending views join the bills to the apartments identically, so a query that reads the same bill
# columns through both views scans and shuffles them only once.
_NORMALIZED_BILLS_SQL = """
    SELECT *, lower(rtrim(apartment_no)) AS apartment_key, lower(rtrim(service_id)) AS service_key
    FROM {db}.monthly_bill
"""
# Shuffle hash joins with the parent tables as the build side avoid sorting the bills. Every billed apartment has a
# total, so the outer join does not change the result; it lets Spark prune the second bill scan if the total is unused.
_BILL_DETAILS_SQL = f"""
    SELECT /*+ SHUFFLE_HASH(homes, terms) */
           b.receipt_no, b.bill_date, terms.cost, homes.apartment_no, CAST(homes.total AS {TOTAL_TYPE}) AS total_so_far,
           terms.service_id, terms.service_name, terms.contractor_id, terms.contract_end
    FROM ({_NORMALIZED_BILLS_SQL}) b
    JOIN (
        SELECT a.apartment_no, t.total
        FROM {{db}}.apartment a LEFT JOIN ({_APARTMENT_TOTALS_SQL}) t ON lower(rtrim(a.apartment_no)) = t.apartment_key
    ) homes ON {_equi_join_condition("b.apartment_key", "lower(rtrim(homes.apartment_no))")}
    JOIN (
        SELECT s.service_id, s.service_name, s.cost, c.contractor_id, c.contract_end
        FROM {{db}}.service s JOIN {{db}}.contractor c ON {_normalized_join_condition("s.contractor_id", "c.contractor_id")}
    ) terms ON {_equi_join_condition("b.service_key", "lower(rtrim(terms.service_id))")}
"""
_SPENDING_SQL = f"""
    SELECT s.service_id, s.service_name, s.contractor_id,
           CAST(u.times_used * s.cost AS {TOTAL_TYPE}) AS total_amount, u.times_used
    FROM (
        SELECT /*+ SHUFFLE_HASH(a) */ b.service_key, count(*) AS times_used
        FROM ({_NORMALIZED_BILLS_SQL}) b
        LEFT SEMI JOIN {{db}}.apartment a ON {_equi_join_condition("b.apartment_key", "lower(rtrim(a.apartment_no))")}
        GROUP BY 1
    ) u
    JOIN {{db}}.service s ON u.service_key = lower(rtrim(s.service_id))
"""
_FREQUENCY_SQL = """
    SELECT s.service_id, s.service_name, s.contractor_id, u.times_used
    FROM (SELECT lower(rtrim(service_id)) AS service_key, count(*) AS times_used FROM {db}.monthly_bill GROUP BY 1) u
    JOIN {db}.service s ON u.service_key = lower(rtrim(s.service_id))
"""
_ATTENDANCE_SQL = f"""
    SELECT p.person_id, p.person_name AS attendee_name, a.apartment_no,
           e.event_name, e.event_date, e.location, o.person_name AS organizer
    FROM (SELECT DISTINCT person_id, lower(rtrim(event_id)) AS event_key FROM {{db}}.event_attendee) l
    JOIN ({{db}}.person p JOIN {{db}}.apartment a ON {_normalized_join_condition("p.apartment_no", "a.apartment_no")})
        ON {_equi_join_condition("l.person_id", "p.person_id")}
    JOIN ({{db}}.community_event e JOIN {{db}}.person o ON {_equi_join_condition("e.organizer_id", "o.person_id")})
        ON {_equi_join_condition("l.event_key", "lower(rtrim(e.event_id))")}
"""
REPORT_VIEWS = {
    "monthly_bill_details": _BILL_DETAILS_SQL,
    "highest_spending": _build_ranked_query(
        _SPENDING_SQL, "total_amount", "spend_rank"
    ),
    "service_frequency": _build_ranked_query(
        _FREQUENCY_SQL, "times_used", "frequency_rank"
    ),
    "event_attendance": _ATTENDANCE_SQL,
}
COMPUTED_VIEWS = {
    "apartment_service_total": f"""
        SELECT a.*, CAST(coalesce(t.total, 0) AS {TOTAL_TYPE}) AS service_total
        FROM {{db}}.apartment a LEFT JOIN ({_APARTMENT_TOTALS_SQL}) t ON lower(rtrim(a.apartment_no)) = t.apartment_key
    """,
    "bill_total_amount": f"""
        SELECT b.receipt_no, b.bill_date, b.apartment_no, b.service_id, s.cost AS total_amount
        FROM {{db}}.monthly_bill b LEFT JOIN {{db}}.service s ON {_normalized_join_condition("b.service_id", "s.service_id")}
    """,
}


def create_report_views(database: Database) -> None:
    """Create the four report views and the two computed-column views. The underlying tables may be empty."""
    for name, query in (REPORT_VIEWS | COMPUTED_VIEWS).items():
        database.spark.sql(
            f"CREATE OR REPLACE VIEW {database.qualified(name)} AS {query.format(db=database.name)}"
        )


def materialize_and_log_views(
    database: Database, wanted: DataFrame, *view_names: str
) -> DataFrame:
    """Materialize ``wanted`` and log the row count of each view in ``view_names``.

    Everything is read in a single query so that Spark runs shared scans and shuffles only once.
    """
    if not view_names:
        return materialize(wanted)
    count_dfs = (
        database.read(name).selectExpr(f"'{name}' AS _view", "count(*) AS _size")
        for name in view_names
    )
    metrics = (
        F.max(when(col("_view") == name, col("_size"))).alias(name)
        for name in view_names
    )
    observation = Observation()
    combined = union_all([wanted, *count_dfs]).observe(observation, *metrics)
    materialized = materialize(combined.filter("_view IS NULL").select(wanted.columns))
    for name, row_count in observation.get.items():
        log.info("view %s has %d rows", name, row_count)
    return materialized


def snapshot_views(database: Database) -> DataFrame:
    """Return a snapshot of ``spending`` per service and ``attendance`` per apartment from the report views."""
    spending = database.read("highest_spending").selectExpr(
        "'spending' AS report",
        "service_id AS row_key",
        "times_used AS row_count",
        "total_amount AS amount",
        "spend_rank",
    )
    counts = database.read("event_attendance").groupBy("apartment_no").count()
    attendance = counts.selectExpr(
        "'attendance' AS report", "apartment_no AS row_key", "count AS row_count"
    )
    return materialize_and_log_views(
        database,
        union_all([spending, attendance]),
        "monthly_bill_details",
        "service_frequency",
    )
