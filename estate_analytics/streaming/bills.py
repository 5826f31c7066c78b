"""Streaming jobs for bills. Files may arrive out of order, and late bills are always counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit

from estate_analytics.functions.money import as_total, sum_money
from estate_analytics.model import MONTHLY_BILL, TOTAL_TYPE, to_ddl
from estate_analytics.operators.ordering import top_n_per_group
from estate_analytics.plans import facts
from estate_analytics.plans.loading.bills import validate_as_of_arrival
from estate_analytics.plans.quality.rules import with_service_terms
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.ledger import (
    IngestionLedger,
    UpsertLedger,
    SnapshotLedger,
    id_range_partition,
)
from estate_analytics.sources.stored import REASON_COLUMN
from estate_analytics.sources.workspace import materialize
from estate_analytics.streaming.feed import FileStream


class BillIngest(FileStream):
    """Deduplicates incoming bills by receipt number, stores the valid ones and quarantines the rest."""

    source = MONTHLY_BILL
    static_tables = ("apartment", "service", "contractor")

    def __init__(
        self,
        inbox: Folder,
        output: Folder,
        apartment: DataFrame,
        service: DataFrame,
        contractor: DataFrame,
    ):
        super().__init__(inbox, output)
        self.parents = with_service_terms(
            {"apartment": apartment, "service": service, "contractor": contractor}
        )
        self.bills = IngestionLedger(
            output / "bills",
            to_ddl(MONTHLY_BILL.stored_types),
            id_range_partition("receipt_no"),
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        """Validate and append only new receipts, so even a file redelivered under a new name adds no rows.

        The stored table serves as the deduplication state, and only the batch's receipt number ranges are read.
        """
        new_bills_df = self.bills.unseen(batch_df, ["receipt_no"], from_files=True)
        self.bills.append(
            validate_as_of_arrival(new_bills_df, self.parents, waived=["too_long"]),
            batch_label,
        )

    def result(self) -> DataFrame:
        """Return all ingested bills, with ``status`` set to ``stored`` or the quarantine reason."""
        status = coalesce(REASON_COLUMN, lit("stored")).alias("status")
        return self.bills.read_both().select(
            "receipt_no", "bill_date", "apartment_no", "service_id", status
        )


class ApartmentTotals(FileStream):
    """Maintains each apartment's bill count and running total, using the prices in effect at ingestion time."""

    source = MONTHLY_BILL
    static_tables = ("apartment", "service")

    def __init__(
        self, inbox: Folder, output: Folder, apartment: DataFrame, service: DataFrame
    ):
        super().__init__(inbox, output)
        self.apartment = apartment
        self.service = service
        schema = f"apartment_no string, bills bigint, service_total {TOTAL_TYPE}, last_bill_date date"
        self.totals = UpsertLedger(output / "totals", schema, _merge_apartment_totals)
        if not self.totals.writes():
            initial_exprs = (
                "0 AS bills",
                "0 AS service_total",
                "NULL AS last_bill_date",
            )
            self.totals.merge(
                apartment.selectExpr("apartment_no", *initial_exprs), "opening"
            )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        matched_df = facts.join_known_apartments(
            facts.get_priced_bills(batch_df, self.service),
            self.apartment,
            "apartment_no",
        )
        increment_exprs = (
            "1 AS bills",
            "cost AS service_total",
            "bill_date AS last_bill_date",
        )
        self.totals.merge(
            matched_df.selectExpr("apartment_no", *increment_exprs), batch_label
        )

    def result(self) -> DataFrame:
        """Return one row per apartment, with zeros if it was never billed."""
        return self.totals.read()


def _merge_apartment_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("apartment_no").agg(
        F.sum("bills").alias("bills"),
        sum_money("service_total").alias("service_total"),
        F.max("last_bill_date").alias("last_bill_date"),
    )


class ServiceLeaderboard(FileStream):
    """Publishes a leaderboard of each month's services, up to spend rank ``places``, after every micro-batch.

    Counts are retained for all services, since late bills can move any of them onto the leaderboard. Only the months
    affected by a batch are re-ranked.
    """

    source = MONTHLY_BILL
    static_tables = ("apartment", "service")

    def __init__(
        self,
        inbox: Folder,
        output: Folder,
        apartment: DataFrame,
        service: DataFrame,
        places: int = 10,
    ):
        super().__init__(inbox, output)
        self.apartment = apartment
        self.service = service.filter("cost IS NOT NULL")
        self.places = places
        counts_schema = "service_key string, bills bigint, bill_month date"
        self.counts = UpsertLedger(
            output / "counts", counts_schema, _merge_service_counts, ["bill_month"]
        )
        leaderboard_schema = f"bill_month date, service_id string, times_used bigint, total_amount {TOTAL_TYPE}, spend_rank bigint"
        self.board = SnapshotLedger(output / "leaderboard", leaderboard_schema)

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        increments_df = materialize(
            facts.aggregate_by_service_month(
                facts.join_known_apartments(
                    facts.normalize_bill_keys(batch_df), self.apartment
                )
            )
        )
        self.counts.merge(increments_df, batch_label)
        # Collects only one value per partition just written.
        affected_months = increments_df.agg(
            collect_set(col("bill_month").cast("string"))
        ).first()[0]
        counts_df = self.counts.read().filter(
            col("bill_month").cast("string").isin(affected_months)
        )
        priced_df = facts.join_known_services(
            counts_df, self.service, "service_id", "cost"
        )
        spend_df = priced_df.withColumns(
            {"times_used": col("bills"), "total_amount": as_total(expr("bills * cost"))}
        )
        top_services_df = top_n_per_group(
            spend_df,
            "total_amount",
            "spend_rank",
            within=["bill_month"],
            limit=self.places,
        )
        self.board.upsert(top_services_df, "bill_month", batch_label)

    def result(self) -> DataFrame:
        """Return the latest published leaderboard."""
        return self.board.read()


def _merge_service_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("service_key", "bill_month").agg(F.sum("bills").alias("bills"))
