"""Command-line interface for listing jobs, running batch and streaming jobs, and maintaining stored tables."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.catalog import Job, all_jobs, jobs_by_subject
from estate_analytics.functions.crypto import Cipher
from estate_analytics.model import RAW_TABLES, STORED_TABLES
from estate_analytics.plans.loading import bills, bulk
from estate_analytics.plans.loading.standing_charges import bill_month
from estate_analytics.plans.loading.text_import import import_csv
from estate_analytics.plans.maintenance import constraints, prices
from estate_analytics.plans.maintenance.residents import rotate_database_key
from estate_analytics.plans.quality.audit import audit_database
from estate_analytics.session import build_session
from estate_analytics.settings import AS_OF_SETTING, get_business_date
from estate_analytics.sources.database import Database
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.raw import read_dataset, read_table, read_tables
from estate_analytics.sources.stored import REASON_COLUMN
from estate_analytics.streaming.bills import (
    ApartmentTotals,
    BillIngest,
    ServiceLeaderboard,
)
from estate_analytics.streaming.guests import GuestCounts, GuestParties
from estate_analytics.streaming.signups import EventSignups

STREAMING_JOBS = {
    "bill_ingest": BillIngest,
    "apartment_totals": ApartmentTotals,
    "service_leaderboard": ServiceLeaderboard,
    "guest_counts": GuestCounts,
    "guest_parties": GuestParties,
    "event_signups": EventSignups,
}
CONVERTERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


class UsageError(ValueError):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified by ``argv``, which defaults to the command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("estate_analytics").setLevel(logging.INFO)
    try:
        args.handler(args)
    except UsageError as error:
        parser.error(str(error))


def _list(_: argparse.Namespace) -> None:
    """List all batch and streaming jobs."""
    for subject, jobs in (jobs_by_subject() | {"streams": STREAMING_JOBS}).items():
        print(subject)
        for name, job in jobs.items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")
            if options := _get_option_types(job):
                print(f"  {'':30}options: {', '.join(options)}")


def _run(args: argparse.Namespace) -> None:
    """Run a batch job."""
    job = all_jobs()[args.job]
    try:
        options = _parse_job_options(job, args)
    except ValueError as error:
        raise UsageError(str(error)) from error
    spark = _get_session()
    if args.as_of:
        spark.conf.set(AS_OF_SETTING, args.as_of.isoformat())
    _write_or_show(job(spark, args.data, **options), args.result)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates tables as new files arrive."""
    spark = _get_session()
    job_class = STREAMING_JOBS[args.feed]
    static_dfs = read_tables(spark, args.data, *job_class.static_tables)
    job = job_class(Folder(spark, args.inbox), Folder(spark, args.output), *static_dfs)
    job.start(args.interval).awaitTermination()
    _write_or_show(job.result(), args.result)


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the bill history in batches. Rerun to resume after an interruption."""
    spark = _get_session()
    table = bills.get_bill_table(Folder(spark, args.output))
    parent_dfs = read_dataset(spark, args.data, bills.BILL_PARENTS)
    bills.backfill(
        table,
        read_table(spark, args.data, "monthly_bill"),
        parent_dfs,
        args.instalments,
    )
    _write_or_show(
        bills.summarize_ingestion_by_month(table, parent_dfs["service"]), args.result
    )


def _reprice(args: argparse.Namespace) -> None:
    """Merge price changes into the price table, seeding it from the raw data on first use, and report the impact."""
    spark = _get_session()
    service_df, bill_df, apartment_df = read_tables(
        spark, args.data, "service", "monthly_bill", "apartment"
    )
    table = prices.get_price_table(Folder(spark, args.output))
    if not table.writes():
        prices.initialize_prices(table, service_df)
    _write_or_show(
        prices.reprice(table, spark.read.parquet(args.changes), bill_df, apartment_df),
        args.result,
    )


def _import_csv(args: argparse.Namespace) -> None:
    """Append CSV files to a typed table and show row counts by quarantine reason."""
    table = import_csv(
        args.files,
        args.table,
        Folder(_get_session(), args.output),
        line_breaks=not args.single_line,
    )
    _write_or_show(table.read_both().groupBy(REASON_COLUMN).count())


def _rotate_key(args: argparse.Namespace) -> None:
    """Re-encrypt the SSNs in an existing database with a new key."""
    database = _open_database(args)
    rotate_database_key(
        database,
        Cipher(database.spark, args.key_file),
        Cipher(database.spark, args.new_key_file),
    )


def _insert(args: argparse.Namespace) -> None:
    """Insert rows into a table in an existing database, rejecting the whole batch if any row is invalid."""
    database = _open_database(args)
    df = database.spark.read.parquet(args.rows)
    options = {
        "as_of": _resolve_as_of_date(args),
        "cipher": _cipher(args),
        "order_by": args.order_by or df.drop("ssn").columns,
    }
    try:
        print(f"inserted {bulk.insert_rows(database, args.table, df, **options)} rows")
    except bulk.RuleViolation as error:
        _write_or_show(error.bad_rows)
        raise SystemExit(str(error)) from error


def _append(args: argparse.Namespace) -> None:
    """Append valid rows to a table in an existing database and quarantine invalid rows."""
    database = _open_database(args)
    bulk.load_tables(
        database,
        {args.table: database.spark.read.parquet(args.rows)},
        _resolve_as_of_date(args),
        _cipher(args),
    )


def _set_prices(args: argparse.Namespace) -> None:
    """Update prices in an existing database. This also reprices all historical bills."""
    prices.update_prices(
        _open_database(args), _get_session().read.parquet(args.changes)
    )


def _bill_month(args: argparse.Namespace) -> None:
    """Generate the month's bills for the recurring charges in an existing database."""
    _write_or_show(
        bill_month(_open_database(args), _resolve_as_of_date(args))
        .groupBy("status")
        .count()
    )


def _audit(args: argparse.Namespace) -> None:
    """Report the constraints that stored rows violate, and optionally add a constraint if it has no violations."""
    database = _open_database(args)
    _write_or_show(
        audit_database(database, _resolve_as_of_date(args)).filter("NOT can_add")
    )
    if args.add_rule:
        if args.quarantine:
            constraints.quarantine_failing(
                database, args.add_rule, _resolve_as_of_date(args)
            )
        try:
            constraints.add_rule(database, args.add_rule, _resolve_as_of_date(args))
        except constraints.RuleRefused as error:
            raise SystemExit(str(error)) from error


def _compact(args: argparse.Namespace) -> None:
    """Compact a table in an existing database, rewriting it in its sort order."""
    _open_database(args).compact(args.table)


def _obsolete(args: argparse.Namespace) -> None:
    """List the directories of obsolete table versions, which retain deleted rows and old-key data until removed."""
    database = _open_database(args)
    for name, versions in database.versions.items():
        for path in (
            *versions.obsolete_folders(),
            *database.quarantine(name).obsolete_folders(),
        ):
            print(path)


def _open_database(args: argparse.Namespace) -> Database:
    return Database.at(Folder(_get_session(), args.database))


def _resolve_as_of_date(args: argparse.Namespace) -> date:
    return args.as_of or get_business_date(_get_session())


def _cipher(args: argparse.Namespace) -> Cipher | None:
    return Cipher(_get_session(), args.key_file) if args.key_file else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="estate-analytics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, reads_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if reads_data:
            subparser.add_argument(
                "--data",
                required=True,
                help="folder with the delivered tables, NAME.parquet each",
            )
            subparser.add_argument(
                "--result",
                help="new folder for the result as Parquet; else its first rows are shown",
            )
        return subparser

    add_command("list", _list, reads_data=False)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day that counts as today, yyyy-mm-dd",
    )
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--key-file",
        type=_read_key,
        help="file with the AES-128 key as 32 hexadecimal digits",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the job's options",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("feed", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output",
        required=True,
        help="folder for the stream's tables and saved progress",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running and look this often, such as '1 hour'; else catch up once",
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--output", required=True, help="folder for the bills and their quarantine"
    )
    backfill_parser.add_argument("--instalments", type=int, default=3)

    reprice_parser = add_command("reprice", _reprice)
    reprice_parser.add_argument(
        "--changes", required=True, help="Parquet files with service_id and cost"
    )
    reprice_parser.add_argument(
        "--output", required=True, help="folder of the price table"
    )

    csv_parser = add_command("import-csv", _import_csv, reads_data=False)
    csv_parser.add_argument(
        "table",
        choices=[name for name, table in RAW_TABLES.items() if not table.secret],
    )
    csv_parser.add_argument(
        "--files", required=True, help="CSV file or folder, with headers"
    )
    csv_parser.add_argument(
        "--output", required=True, help="folder for the typed table and its quarantine"
    )
    csv_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, so files can be split",
    )

    _add_database_commands(partial(add_command, reads_data=False))
    return parser


def _add_database_commands(
    add_command: Callable[[str, Callable], argparse.ArgumentParser],
) -> None:
    def add_db_command(
        name: str, handler: Callable, with_as_of: bool = False
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--database", required=True, help="folder of a loaded database"
        )
        if with_as_of:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                help="the day that counts as today, yyyy-mm-dd",
            )
        return subparser

    insert_parser = add_db_command("insert", _insert, with_as_of=True)
    append_parser = add_db_command("append", _append, with_as_of=True)
    insert_parser.add_argument(
        "--order-by",
        nargs="+",
        help="columns by which new identities are given; by default all",
    )
    for write_parser in (insert_parser, append_parser):
        write_parser.add_argument("table", choices=STORED_TABLES)
        write_parser.add_argument(
            "--rows", required=True, help="Parquet files with the new rows"
        )
        write_parser.add_argument(
            "--key-file",
            type=_read_key,
            help="file with the database's key, needed for persons",
        )

    add_db_command("set-prices", _set_prices).add_argument(
        "--changes", required=True, help="Parquet: service_id, cost"
    )
    add_db_command("bill-month", _bill_month, with_as_of=True)
    add_db_command("compact", _compact).add_argument("table", choices=STORED_TABLES)
    add_db_command("obsolete", _obsolete)

    audit_parser = add_db_command("audit", _audit, with_as_of=True)
    audit_parser.add_argument("--add-rule", choices=constraints.TABLE_BY_CONSTRAINT)
    audit_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="first set aside the rows that break that rule",
    )

    rotate_parser = add_db_command("rotate-key", _rotate_key)
    rotate_parser.add_argument(
        "--key-file", required=True, type=_read_key, help="file with the current key"
    )
    rotate_parser.add_argument(
        "--new-key-file",
        required=True,
        type=_read_key,
        help="file with the key to change to",
    )


def _read_key(path: str) -> bytes:
    try:
        return bytes.fromhex(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"no key can be read from {path}: {error}"
        ) from error


def _get_option_types(job: Job) -> dict[str, type]:
    """Return the name and type of each keyword-only job option that can be passed with ``--set``."""
    option_types = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and name not in (
            "output_dir",
            "key",
        ):
            hint = parameter.annotation
            option_types[name] = next(
                t
                for t in (hint, typing.get_origin(hint), *typing.get_args(hint))
                if t in CONVERTERS
            )
    return option_types


def _parse_job_options(job: Job, args: argparse.Namespace) -> dict:
    job_params = inspect.signature(job).parameters
    option_types = _get_option_types(job)
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in args.set):
        if name not in option_types:
            raise ValueError(f"{job.__name__} has no option {name}")
        options[name] = CONVERTERS[option_types[name]](raw_value)
    if args.output:
        options["output_dir"] = args.output
    if args.key_file:
        options["key"] = args.key_file
    if "output_dir" in options and "output_dir" not in job_params:
        raise ValueError(
            f"{job.__name__} stores no tables; use --result to keep its result"
        )
    if "key" in options and "key" not in job_params:
        raise ValueError(f"{job.__name__} needs no key")
    if "key" in job_params and args.output and not args.key_file:
        raise ValueError(
            f"{job.__name__} needs --key-file, or the identity numbers in --output could never be read"
        )
    return options


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _write_or_show(df: DataFrame, path: str | None = None) -> None:
    """Write the result as Parquet or show it. Decrypted SSNs are dropped so they never reach a file or the terminal."""
    df = df.drop("ssn_restored")
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)
