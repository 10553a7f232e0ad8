"""Management accounting on Apache Spark: load the books, check them and report on them."""

from __future__ import annotations

import logging
import re
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from ledgermill.model import ConstraintViolation
from ledgermill.operators.mart.star import read_mart_ledger, open_mart, count_table_rows
from ledgermill.operators.measures.catalog import CATALOG
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import GRAINS
from ledgermill.operators.quality import verification
from ledgermill.operators.selection import Not
from ledgermill.plans import (
    budget_review,
    closing,
    exports,
    maintenance,
    raw_layer,
    reporting,
)
from ledgermill.plans.reload import full_reload
from ledgermill.registry import discover_queries
from ledgermill.session import build_session
from ledgermill.settings import Settings, read_settings
from ledgermill.sources.deliveries import read_lines
from ledgermill.sources.extracts import export_extracts, read_extracts
from ledgermill.sources.schemas import BUDGET_TABLES
from ledgermill.sources.store import Store
from ledgermill.sources.tables import read_books, read_table
from ledgermill.streaming import ingest, monitors
from ledgermill.streaming.batches import read_books_stream, read_table_stream

# The options that several commands share.
OPTIONS = {
    "tables": {
        "required": True,
        "help": "folder of the input tables, each as NAME.parquet",
    },
    "source": {"required": True, "help": "folder of the delivered CSV files"},
    "mart": {"required": True, "help": "folder that a reload has published to"},
    "target": {"required": True, "help": "folder to publish to"},
    "settings": {
        "help": "TOML file with calendar, chart of accounts, budget and margins"
    },
    "output": {"help": "new folder for the whole result as Parquet"},
    "line-breaks": {
        "action": "store_true",
        "help": "values may span lines; files are not split",
    },
}

# The streams of one input table, and those of the journal together with its master data.
TABLE_STREAMS = {
    "intake": ("journal_csv", ingest.take_in_extracts),
    "dedupe": ("journal", ingest.drop_redeliveries),
    "corrections": ("journal_corrections", ingest.merge_corrections),
}
LEDGER_STREAMS = {
    "ledger": ingest.append_to_ledger,
    "monitor": monitors.monitor_pl,
    "alerts": monitors.watch_budget,
}

INTEGER_ATTRIBUTES = ("year", "quarter", "month")
MAX_DISPLAY_ROWS = 50


def reload(args: Namespace) -> None:
    """Rebuild the raw layer and the star schema from four CSV extracts."""
    rules = _load_settings(args).ledger
    spark = build_session()
    if args.tables:
        weights = read_table(spark, args.tables, "product_weights")
    else:
        weights = read_extracts(spark, args.source, ["product_weights"])[
            "product_weights"
        ]
    options = {"strict": args.strict, "line_breaks": args.line_breaks}
    _write_or_show(
        full_reload(spark, args.source, args.target, weights, rules, **options)
    )


def load_lines(args: Namespace) -> None:
    """Load journal CSV files into the raw layer, quarantining bad lines."""
    spark = build_session()
    loaded = raw_layer.load_journal_lines(
        spark, read_lines(spark, args.source), args.target
    )
    _write_or_show(
        count_table_rows(loaded, [raw_layer.RAW_JOURNAL, raw_layer.REJECTED_LINES])
    )


def verify(args: Namespace) -> None:
    """Check a delivered journal extract against the sender's counts and control totals."""
    settings = _load_settings(args)
    spark = build_session()
    journal = read_extracts(spark, args.source, ["journal"], args.line_breaks)[
        "journal"
    ]
    expectations = verification.build_expectations(spark, dict(args.expectations))
    calendar = settings.ledger.calendar
    checks = verification.verify_journal(
        journal, expectations, settings.margins, calendar
    )
    if failures := verification.failures(checks):
        raise ConstraintViolation(failures)


def correct(args: Namespace) -> None:
    """Merge journal corrections into the stored journal and fact."""
    spark = build_session()
    corrections = read_table(spark, args.tables, "journal_corrections")
    maintenance.apply_corrections(spark, corrections, args.mart)


def close(args: Namespace) -> None:
    """Consolidate journal, CSV deliveries and corrections, and publish their star schema."""
    rules = _load_settings(args).ledger
    spark = build_session()
    late = (
        read_table(spark, args.tables, name)
        for name in ("journal_csv", "journal_corrections")
    )
    audit = closing.close_books(
        spark, read_books(spark, args.tables), *late, args.target, rules
    )
    _write_or_show(audit.orderBy("year", "month"))


def reports(args: Namespace) -> None:
    """Refresh the tables behind the report pages."""
    _write_or_show(
        reporting.refresh_reports(build_session(), args.mart, args.target, args.months)
    )


def measure(args: Namespace) -> None:
    """Evaluate measures on the stored mart."""
    ledger = open_mart(build_session(), args.mart)
    result = evaluate(
        ledger, args.names, args.by, args.grain, dict(args.where), args.every_period
    )
    _write_or_show(
        result if args.output else result.orderBy(result.columns), args.output
    )


def sql(args: Namespace) -> None:
    """Run Spark SQL on the view `signed_ledger` and on stored tables such as `mart_dim_date`."""
    mart = Store(build_session(), args.mart).snapshot()
    mart.create_views()
    read_mart_ledger(mart).create_view()
    _write_or_show(mart.spark.sql(args.statement), args.output)


def plan(args: Namespace) -> None:
    """Export the budget as a journal extract of plan postings."""
    assumptions = _load_settings(args).budget
    spark = build_session()
    tables = (read_table(spark, args.tables, name) for name in BUDGET_TABLES)
    exports.build_plan_journal(*tables, args.target, assumptions)


def review(args: Namespace) -> None:
    """Load the draft budget into a mart of its own, and compare it with plan and actuals."""
    settings = _load_settings(args)
    spark = build_session()
    tables = (read_table(spark, args.tables, name) for name in BUDGET_TABLES)
    comparison = budget_review.review_draft_budget(
        read_books(spark, args.tables),
        *tables,
        args.target,
        settings.budget,
        settings.ledger,
    )
    _write_or_show(comparison, args.output)


def export(args: Namespace) -> None:
    """Export the journal and master data as CSV extracts."""
    policy = _load_settings(args).margins
    spark = build_session()
    books = read_books(spark, args.tables)
    if not args.adjust:
        export_extracts(spark, books.extracts, args.target)
    elif failures := exports.adjust_verify_export(
        spark, books, args.target, policy
    ).failures:
        raise ConstraintViolation(failures)


def stream(args: Namespace) -> None:
    """Run a stream over the files that have arrived since its last run."""
    rules = _load_settings(args).ledger
    spark = build_session()
    if args.job in LEDGER_STREAMS:
        books = read_books_stream(spark, args.tables)
        running = LEDGER_STREAMS[args.job](
            books, args.target, rules=rules, every=args.every
        )
    else:
        name, start = TABLE_STREAMS[args.job]
        running = start(
            read_table_stream(spark, args.tables, name), args.target, every=args.every
        )
    running.awaitTermination()


def query(args: Namespace) -> None:
    """Run a ready-made query on the input tables."""
    _write_or_show(
        discover_queries()[args.name](build_session(), args.tables), args.output
    )


def table(args: Namespace) -> None:
    """Read a published table or, without a name, list them."""
    published = Store(build_session(), args.target).snapshot()
    if args.name:
        _write_or_show(published.read(args.name), args.output)
    else:
        print(*published.tables, sep="\n")


def folders(args: Namespace) -> None:
    """List the folders that hold a published table or extract, for other tools to read."""
    print(*Store(build_session(), args.target).snapshot().folders(args.name), sep="\n")


def compact(args: Namespace) -> None:
    """Merge the small files that a stream has appended to a table."""
    maintenance.compact(build_session(), args.target, args.name)


def unused(args: Namespace) -> None:
    """List the folders that no published table needs any more."""
    print(*Store(build_session(), args.target).unused_folders(), sep="\n")


def show(args: Namespace) -> None:
    """List the ready-made queries or the measures."""
    if args.what == "measures":
        print(*sorted(CATALOG), sep="\n")
    else:
        print(
            *(f"{name}: {run.__doc__}" for name, run in discover_queries().items()),
            sep="\n",
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the input was refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgermill").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, FileNotFoundError) as refusal:
        print(f"ledgermill: {refusal}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgermill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None], *shared: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for option in shared:
            options.add_argument(f"--{option}", **OPTIONS[option])
        return options

    options = add(reload, "source", "target", "settings", "line-breaks")
    options.add_argument(
        "--tables", help="folder of product_weights.parquet, if not sent as CSV"
    )
    options.add_argument(
        "--strict", action="store_true", help="refuse missing or long values"
    )
    add(load_lines, "source", "target")
    options = add(verify, "source", "settings", "line-breaks")
    options.add_argument(
        "expectations", nargs="+", type=_expectation, metavar="CHECK=VALUE"
    )
    add(correct, "tables", "mart")
    add(close, "tables", "target", "settings")
    options = add(reports, "mart", "target")
    options.add_argument(
        "--months", type=_months, help="such as 2024, 2024:3 or 2024:4-6"
    )

    options = add(measure, "mart", "output")
    options.add_argument("names", nargs="+", metavar="MEASURE")
    options.add_argument("--by", nargs="*", default=(), metavar="ATTRIBUTE")
    options.add_argument("--grain", choices=GRAINS, default="month")
    options.add_argument(
        "--where", nargs="*", type=_condition, default=(), help="a=x,y or a!=x"
    )
    options.add_argument(
        "--every-period", action="store_true", help="also those without postings"
    )
    add(sql, "mart", "output").add_argument("statement")

    add(plan, "tables", "target", "settings")
    add(review, "tables", "target", "settings", "output")
    options = add(export, "tables", "target", "settings")
    options.add_argument(
        "--adjust", action="store_true", help="apply and verify the margin policy"
    )

    options = add(stream, "tables", "target", "settings")
    options.add_argument("job", choices=[*TABLE_STREAMS, *LEDGER_STREAMS])
    options.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    options = add(query, "tables", "output")
    options.add_argument("name", choices=discover_queries(), metavar="QUERY")
    add(table, "target", "output").add_argument("name", nargs="?", metavar="TABLE")
    add(folders, "target").add_argument("name", metavar="TABLE")
    add(compact, "target").add_argument("name", metavar="TABLE")
    add(unused, "target")
    add(show).add_argument("what", choices=("queries", "measures"))
    return parser


def _load_settings(args: Namespace) -> Settings:
    return read_settings(args.settings) if args.settings else Settings()


def _condition(text: str) -> tuple[str, object]:
    parts = re.fullmatch(r"(\w+)(!?)=(.*)", text)
    if not parts:
        raise ArgumentTypeError(f"{text!r} is neither a=x,y nor a!=x,y")
    attribute, negated, listed = parts.groups()
    values = list(
        map(int if attribute in INTEGER_ATTRIBUTES else str, listed.split(","))
    )
    return attribute, Not(values) if negated else values


def _months(text: str) -> reporting.Months:
    parts = re.fullmatch(r"(\d+)(?::(\d+)(?:-(\d+))?)?", text)
    if not parts:
        raise ArgumentTypeError(f"{text!r} is not like 2024, 2024:3 or 2024:4-6")
    year, first, last = parts.groups()
    return reporting.Months(int(year), int(first or 1), int(last or first or 12))


def _expectation(text: str) -> tuple[str, tuple[Decimal, Decimal]]:
    parts = re.fullmatch(r"(\w+)=(-?\d+(?:\.\d+)?)", text)
    if not parts:
        raise ArgumentTypeError(
            f"{text!r} is not like rows=1200 or revenue_Ist_2024=1500.25"
        )
    is_margin = parts[1].startswith("margin_")
    tolerance = (
        verification.MARGIN_TOLERANCE if is_margin else verification.TOTAL_TOLERANCE
    )
    return parts[1], (Decimal(parts[2]), tolerance)


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
