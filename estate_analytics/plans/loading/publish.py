"""End-to-end pipeline: validate and load the raw files, then publish reports from the stored tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from estate_analytics.concurrency import run_concurrently
from estate_analytics.functions.crypto import Cipher
from estate_analytics.plans import facts
from estate_analytics.plans.loading.bulk import reload
from estate_analytics.plans.reports import computed, routines, standing, views
from estate_analytics.sources.database import Database
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.raw import read_dataset, verify_schemas
from estate_analytics.sources.stored import SnapshotTable
from estate_analytics.sources.workspace import materialize

REPORTING_TABLES = ("building", *views.VIEW_TABLES)


def load_and_publish(
    data_dir: str, output: Folder, as_of: date, cipher: Cipher
) -> dict[str, DataFrame]:
    """Build ``output/tables`` and ``output/reports`` from the raw files; return the reports read from storage.

    Nothing is written unless all files match the declared schema. A rerun replaces the previous output,
    and existing tables and reports stay readable until their replacements are complete.
    """
    verify_schemas(output.spark, data_dir, REPORTING_TABLES)
    database = Database(output / "tables", REPORTING_TABLES)
    reload(
        database, read_dataset(output.spark, data_dir, REPORTING_TABLES), as_of, cipher
    )
    views.create_report_views(database)
    routines.create_functions(database, as_of)
    return publish_reports(database, output / "reports")


def publish_reports(database: Database, folder: Folder) -> dict[str, DataFrame]:
    """Build and write every report from the stored tables; return the reports read from storage.

    Only the detail report needs individual bills. All counts and totals share a single pre-aggregation.
    """
    bill, apartment, service, contractor = map(
        database.read, ("monthly_bill", "apartment", "service", "contractor")
    )
    attendee, person, event = map(
        database.read, ("event_attendee", "person", "community_event")
    )
    bill_counts = materialize(facts.preaggregate_bills(bill))
    costs = materialize(computed.compute_apartment_totals(bill_counts, service))
    report_builders = {
        "monthly_bill_details": partial(
            standing.monthly_bill_details,
            bill,
            apartment,
            service,
            contractor,
            costs=costs,
            tally=bill_counts,
        ),
        "highest_spending": partial(
            standing.highest_spending, bill_counts, apartment, service
        ),
        "service_frequency": partial(standing.service_frequency, bill_counts, service),
        "event_attendance": partial(
            standing.event_attendance, attendee, person, event, apartment
        ),
        "apartment_totals": partial(
            computed.with_service_total, apartment, bill_counts, service, costs=costs
        ),
    }

    def publish_report(name: str) -> DataFrame:
        report = report_builders[name]()
        report_table = SnapshotTable(folder / name, report.schema)
        report_table.replace(report)
        return report_table.read()

    return dict(
        zip(
            report_builders,
            run_concurrently(
                database.spark,
                [partial(publish_report, name) for name in report_builders],
            ),
        )
    )
