"""Incrementally maintain a summary of bills by service and month without reprocessing old bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from estate_analytics.functions.money import as_total
from estate_analytics.plans import facts
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.stored import PartitionedTable


class MonthlySummary:
    """Bill counts per service and month, partitioned by month.

    Only counts are stored. Amounts are computed at read time, so price changes do not require a refresh.
    """

    def __init__(self, folder: Folder):
        schema = "service_key string, bills bigint, first_merge int, last_merge int, bill_month date"
        self.table = PartitionedTable(folder, schema, "bill_month")

    def merge(self, bills: DataFrame, label: str) -> None:
        """Merge a batch of bills with join keys, unless a batch with this label was already merged.

        Late-arriving bills are always accepted. Only the month partitions present in the batch are read and rewritten.
        """
        merge_index = lit(len(self.table.labels()))
        initial_aggregates = {
            "bills": lit(1),
            "first_merge": merge_index,
            "last_merge": merge_index,
        }
        self.table.merge(
            facts.with_bill_month(bills).withColumns(initial_aggregates),
            _merge_monthly_counts,
            label,
        )

    def catch_up(self, bills: DataFrame) -> None:
        """Merge bills (with join keys) past the ``received_at`` watermark, using ``receipt_no`` to break ties.

        The watermark is stored at the end of each write's label, so it is always consistent with the counts.
        The initial load and the first increment are recorded even if empty; later empty batches are no-ops.
        """
        labels = self.table.labels()
        watermark = [
            int(part) for label in labels[-1:] for part in label.split("_")[1:]
        ]
        position = expr(
            "array(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at), receipt_no)"
        )
        if watermark:
            watermark_time = expr(
                f"timestampadd(MICROSECOND, {watermark[0]}, TIMESTAMP_NTZ '1970-01-01')"
            )
            bills = bills.filter(col("received_at") >= watermark_time).filter(
                position > lit(watermark).cast("array<bigint>")
            )
        new_watermark = bills.agg(F.max(position)).first()[0]
        if new_watermark or len(labels) < 2:
            self.merge(
                bills,
                "_".join(
                    map(str, [f"merge{len(labels)}", *(new_watermark or watermark)])
                ),
            )

    def report(self, service: DataFrame) -> DataFrame:
        """Return monthly bill counts and amounts for known services, with the last merge's action on each row."""
        last_merge_index = len(self.table.labels()) - 1
        action = (
            when(col("last_merge") < last_merge_index, "kept")
            .when(col("first_merge") == last_merge_index, "inserted")
            .otherwise("updated")
        )
        return facts.join_known_services(
            self.table.read(), service, "service_id", "cost"
        ).select(
            "service_id",
            "bill_month",
            "bills",
            as_total(col("bills") * col("cost")).alias("amount"),
            action.alias("merge_action"),
        )


def _merge_monthly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("service_key", "bill_month").agg(
        F.sum("bills").alias("bills"),
        F.min("first_merge").alias("first_merge"),
        F.max("last_merge").alias("last_merge"),
    )
