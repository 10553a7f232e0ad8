"""Tests for batch job outputs, failure handling and idempotency."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgermill.model import ConstraintViolation, MarginPolicy
from ledgermill.operators.mart import corrections, star
from ledgermill.plans import closing, exports, maintenance, raw_layer, reload, reporting
from ledgermill.registry import load_sql_statements
from ledgermill.sources.extracts import export_extracts, read_extracts
from ledgermill.sources.schemas import SCHEMAS
from ledgermill.sources.store import Store
from ledgermill.sources.tables import read_books
from tests.support import (
    ACCOUNTS,
    assert_same_rows,
    make_books,
    make_correction,
    make_df,
    make_plan_posting,
    make_posting,
    collect_sorted_rows,
    run_sql,
)

JOURNAL = [
    make_posting("2022-03-01", "6000", 1, voucher="A"),
    make_posting("2023-03-01", "6000", 2, voucher="B"),
    make_posting("2023-03-01", "6000", 2, voucher="B"),
    make_posting("2024-03-01", "5000", 4, voucher="C"),
    make_posting("2024-03-01", "9999", 8, voucher="D"),
]

CORRECTIONS = [
    make_correction(2, 9, "B", make_posting("2023-03-01", "6000", 99)),
    make_correction(1, 10, "B", make_posting("2024-04-01", "6000", 5)),
    make_correction(1, 10, "B", make_posting("2024-04-01", "6000", 5)),
    make_correction(3, 10, "C", make_posting("2024-03-01", "5000", 99)),
    make_correction(4, 10, "C", None),
    make_correction(5, 10, "late", make_posting("2024-05-01", "4000", 6)),
    make_correction(6, 10, "unheard of", None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_reload(spark, tmp_path, warehouse):
    def run(journal, accounts=ACCOUNTS, **options):
        books = make_books(spark, journal, accounts=accounts)
        source = str(tmp_path / "delivery")
        export_extracts(spark, books.extracts, source)
        target = warehouse.root.location
        return reload.full_reload(
            spark, source, target, books.product_weights, **options
        )

    return run


def test_reload_reports_row_counts_and_data_quality_issues(run_reload, warehouse):
    audit_df = run_reload(
        [*JOURNAL, make_posting("2024-03-01", "4000", 1, posting_text=None)]
    )
    assert dict(collect_sorted_rows(audit_df)) == {
        "journal": 6,
        "dim_date": 1096,
        "dim_account": 8,
        "dim_costcenter": 3,
        "dim_product": 4,
        "dim_scenario": 2,
        "dim_cost_type": 2,
        "fact_journal": 6,
    }
    assert collect_sorted_rows(warehouse.read("mart/dim_scenario")) == [
        (1, "Plan", "Budget", 1),
        (2, "Ist", "Ist", 2),
    ]
    assert collect_sorted_rows(warehouse.read("mart/dim_cost_type")) == [
        (1, "variabel", "Variable Kosten", 1),
        (2, "fix", "Fixkosten", 2),
    ]
    rejected_df = warehouse.read(reload.REJECTED_POSTINGS)
    assert collect_sorted_rows(rejected_df, "voucher", "broken_rules") == [
        ("D", ["account"])
    ]
    failed_checks_df = warehouse.read(reload.COLUMN_REPORT).where("NOT ok")
    assert collect_sorted_rows(failed_checks_df, "column_name", "missing") == [
        ("posting_text", 1)
    ]


def test_failed_or_interrupted_reload_keeps_previous_release(
    spark, tmp_path, run_reload, warehouse
):
    def collect_published_rows():
        return [
            collect_sorted_rows(warehouse.read(table))
            for table in (raw_layer.RAW_JOURNAL, star.FACT_TABLE)
        ]

    def interrupt_after_dimensions(step):
        if step == "dimensions":
            raise KeyboardInterrupt

    run_reload(JOURNAL, strict=True)
    rows_before = collect_published_rows()
    next_day_journal = [make_posting("2024-03-02", "4000", 1)]

    with pytest.raises(ConstraintViolation) as exc_info:
        run_reload([make_posting(None, "40000", 1)], strict=True)
    assert "journal.account_id: 0 missing, 1 too long" in exc_info.value.violations
    assert "journal.posting_date: 1 missing, 0 too long" in exc_info.value.violations
    with pytest.raises(ConstraintViolation, match="account_id '4000' occurs 2 times"):
        run_reload(next_day_journal, accounts=[*ACCOUNTS, ACCOUNTS[0]])
    with pytest.raises(FileNotFoundError):
        weights_df = make_df(spark, "product_weights", [])
        reload.full_reload(
            spark, str(tmp_path / "nothing"), warehouse.root.location, weights_df
        )
    with pytest.raises(KeyboardInterrupt):
        run_reload(next_day_journal, after_step=interrupt_after_dimensions)
    assert collect_published_rows() == rows_before and warehouse.snapshot().number == 1

    run_reload(next_day_journal)
    assert collect_sorted_rows(
        warehouse.read(star.FACT_TABLE), "journal_key", "date_key"
    ) == [(1, 20240302)]


def test_malformed_extract_keeps_previous_raw_table(spark, tmp_path, warehouse):
    def load_accounts(content):
        (tmp_path / "accounts.csv").write_text(content)
        raw_layer.load_extracts(
            spark, str(tmp_path), warehouse.root.location, ["accounts"]
        )

    load_accounts("id,name,type\n1,a,x\n")
    load_accounts("id,name,type\n1,a,x\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_accounts("id,name,type\n2,b,x\n3,cut off\n")
    assert collect_sorted_rows(warehouse.read("raw/accounts")) == [("1", "a", "x")]


def test_reloading_lines_overwrites_journal_and_quarantine(spark, warehouse):
    valid_line = "2024-02-29,V1,4000,K1,12.5,H,text,Ist,2024,2"
    csv_lines = ["header", valid_line, "cut", valid_line]
    lines_df = make_df(
        spark, "journal_csv", [("f", n, line) for n, line in enumerate(csv_lines, 1)]
    )
    for _ in range(2):
        snapshot = raw_layer.load_journal_lines(
            spark, lines_df, warehouse.root.location
        )
    assert (
        collect_sorted_rows(snapshot.read(raw_layer.RAW_JOURNAL), "voucher")
        == [("V1",)] * 2
    )
    assert collect_sorted_rows(snapshot.read(raw_layer.REJECTED_LINES)) == [
        ("f", 3, "shape", "cut")
    ]


def test_corrections_overwrite_only_affected_year_partitions(
    spark, run_reload, warehouse
):
    def list_2022_files():
        tables = (
            warehouse.read(table) for table in (raw_layer.RAW_JOURNAL, star.FACT_TABLE)
        )
        return [
            {file for file in table.inputFiles() if "year=2022" in file}
            for table in tables
        ]

    run_reload(JOURNAL)
    files_before = list_2022_files()
    corrections_df = make_df(spark, "journal_corrections", CORRECTIONS)
    for _ in range(2):
        snapshot = maintenance.apply_corrections(
            spark, corrections_df, warehouse.root.location
        )
        assert collect_sorted_rows(
            snapshot.read(raw_layer.RAW_JOURNAL), "voucher", "amount", "change_id"
        ) == [
            ("A", 1, None),
            ("B", 5, 1),
            ("D", 8, None),
            ("late", 6, 5),
        ]
        fact_df = snapshot.read(star.FACT_TABLE)
        assert collect_sorted_rows(fact_df, "year", "amount") == [
            (2022, 1),
            (2024, 5),
            (2024, 6),
        ]
        assert collect_sorted_rows(fact_df, "count(DISTINCT journal_key)") == [(3,)]
    assert list_2022_files() == files_before and all(files_before)

    failing_df = corrections_df.selectExpr(
        "* EXCEPT (side)", "string(raise_error('disk full')) AS side"
    )
    with pytest.raises(Exception, match="disk full"):
        maintenance.apply_corrections(spark, failing_df, warehouse.root.location)
    assert warehouse.snapshot().number == snapshot.number


def test_stale_correction_is_ignored_until_journal_is_reloaded(spark, warehouse):
    def load_journal():
        with warehouse.publish() as release:
            raw_layer.write_raw(
                release, {"journal": make_df(spark, "journal", JOURNAL[:2])}
            )

    def merge_corrections(*changes):
        corrections_df = make_df(spark, "journal_corrections", changes)
        snapshot = maintenance.apply_corrections(
            spark, corrections_df, warehouse.root.location
        )
        return collect_sorted_rows(
            raw_layer.read_raw(snapshot, "journal"), "voucher", "amount"
        )

    amendment = make_correction(2, 9, "B", make_posting(None, "6000", 7))
    cancellation = make_correction(1, 10, "B", None)
    load_journal()
    assert merge_corrections(cancellation) == merge_corrections(amendment) == [("A", 1)]
    load_journal()
    assert merge_corrections(amendment) == [("A", 1), ("B", 7)]
    assert merge_corrections(cancellation) == [("A", 1)]


def test_restatement_report_lists_only_changed_amounts(spark):
    same_amount_correction = make_correction(
        7, 10, "A", make_posting("2022-03-09", "6000", 1, posting_text="reworded")
    )
    corrections_df = make_df(
        spark, "journal_corrections", [*CORRECTIONS, same_amount_correction]
    )
    report_df = corrections.restatement_report(
        make_books(spark, JOURNAL), corrections_df, ["year", "month"]
    )
    assert collect_sorted_rows(report_df) == [
        (2023, 3, -4, None, 4),
        (2024, 3, -4, None, 4),
        (2024, 4, None, -5, -5),
        (2024, 5, None, 6, 6),
    ]


def test_published_reports_match_reference_sql(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    mart_path = str(tmp_path / "mart")
    target = str(tmp_path / "reports")
    star.load_mart(spark, read_books(spark, str(data_dir)), mart_path)
    reporting.refresh_reports(spark, mart_path, target)
    snapshot = Store(spark, target).snapshot()
    queries = load_sql_statements()
    assert snapshot.number == snapshot.properties["mart_release"] == 1
    for name in reporting.REPORTS:
        assert_same_rows(
            snapshot.read(f"reports/{name}"), run_sql(data_dir, queries[name])
        )


def test_rebuilding_plan_journal_overwrites_extract(spark, tmp_path):
    tables = (
        make_df(
            spark,
            "plan_drivers",
            [("4000", "A", 100, "Tee, grün"), ("4000", "B", 0, "Tee")],
        ),
        make_df(spark, "plan_seasons", [("revenue", 3, 1)]),
        make_df(spark, "center_weights", [("A", "K1", 1), ("B", "K1", 1)]),
    )
    for _ in range(2):
        postings_df = exports.build_plan_journal(*tables, str(tmp_path))
    assert_same_rows(
        read_extracts(spark, str(tmp_path), ["journal"])["journal"], postings_df
    )
    assert collect_sorted_rows(
        postings_df.where("fiscal_year = 2023"), "voucher", "amount", "posting_text"
    ) == [
        ("BLG-2023-00001", 107, "Tee, grün Maerz 2023"),
        ("BLG-2023-00002", 0, "Tee Maerz 2023"),
    ]


def test_failed_verification_keeps_previous_extracts(spark, tmp_path):
    policy = MarginPolicy(targets={(2024, 1): 0.1})
    target = str(tmp_path)
    days = ("2024-01-01", "2024-02-01")
    valid_postings = [
        make_posting(day, *entry)
        for day in days
        for entry in (("4000", 100), ("6000", 441))
    ]
    extra_postings = [
        make_plan_posting("2024-01-31", "4000", 1),
        make_posting("2024-01-01", "4000", -1, voucher="minus"),
    ]
    result = exports.adjust_verify_export(
        spark, make_books(spark, valid_postings + extra_postings), target, policy
    )
    assert result.exported
    assert collect_sorted_rows(result.periods) == [
        (2024, 1, 100, 490, 441, 0.1),
        (2024, 2, 100, 450, 441, 0.02),
    ]
    assert collect_sorted_rows(
        Store(spark, target).read(exports.UNUSABLE_POSTINGS), "voucher"
    ) == [("minus",)]
    files_before = sorted(Path(target).rglob("*.csv"))

    one_cent_postings = [
        make_posting("2024-02-01", account, "0.01") for account in ("4000", "6000")
    ]
    result = exports.adjust_verify_export(
        spark, make_books(spark, one_cent_postings), target, policy
    )
    assert [failure.split()[0] for failure in result.failures] == [
        "below_floor",
        "margin_2024_1",
    ]
    assert sorted(Path(target).rglob("*.csv")) == files_before
    amounts = collect_sorted_rows(read_extracts(spark, target)["journal"], "amount")
    assert amounts == [(1,), (441,), (441,), (450,), (490,)]


def test_month_range_reports_match_reference_sql_on_filtered_journal(
    spark, data_root, tmp_path
):
    full_data_dir = data_root / "sf0.01"

    def write_month_subset(first_month, last_month):
        subset_dir = tmp_path / f"{first_month}-{last_month}"
        subset_dir.mkdir()
        for name in SCHEMAS.keys() - {"journal"}:
            shutil.copyfile(
                full_data_dir / f"{name}.parquet", subset_dir / f"{name}.parquet"
            )
        filter_sql = f"FROM journal WHERE month(posting_date) BETWEEN {first_month} AND {last_month}"
        pq.write_table(
            run_sql(full_data_dir, filter_sql), subset_dir / "journal.parquet"
        )
        return subset_dir

    def stated(name, data_dir, columns="*", condition="true"):
        reference_sql = load_sql_statements()[name]
        return run_sql(
            data_dir,
            f"SELECT {columns} FROM ({reference_sql}) WHERE year = 2024 AND {condition}",
        )

    q2_dir = write_month_subset(4, 6)
    h1_dir = write_month_subset(1, 6)
    expected = {name: stated(name, q2_dir) for name in reporting.REPORTS}
    for name in ("kpi_scorecard", "break_even", "variance_bridge"):
        expected[name] = stated(name, full_data_dir, condition="month BETWEEN 4 AND 6")
    name = "margin_class_leverage"
    expected[name] = stated(name, full_data_dir, condition="quarter = 2")
    name = "area_months_out_of_tolerance"
    expected[name] = stated(name, q2_dir, "* REPLACE (3 AS n_months)")
    name, join_key_expr = (
        "cost_center_report",
        "concat(area, '/', costcenter_name) AS key",
    )
    intensities = stated(
        name, h1_dir, f"{join_key_expr}, staff_intensity, nonstaff_intensity"
    )
    q2_totals = stated(
        name,
        q2_dir,
        f"* EXCLUDE (staff_intensity, nonstaff_intensity), {join_key_expr}",
    )
    expected[name] = q2_totals.join(intensities, "key").drop_columns("key")

    mart_path = str(tmp_path / "mart")
    target = str(tmp_path / "reports")
    star.load_mart(
        spark, read_books(spark, str(full_data_dir)), mart_path, numbered=False
    )
    reporting.refresh_reports(spark, mart_path, target, reporting.Months(2024, 4, 6))
    snapshot = Store(spark, target).snapshot()
    for name, table in expected.items():
        assert_same_rows(snapshot.read(f"reports/{name}"), table)
    totals = reporting.control_totals(snapshot).collect()
    assert len(totals) == 76
    for total in totals:
        column = expected[total.table_name][total.column_name].cast(
            "double", safe=False
        )
        expected_abs_sum = pytest.approx(pc.sum(pc.abs(column)).as_py())
        assert total[3:] == (
            len(column),
            len(column) - column.null_count,
            expected_abs_sum,
        )


def test_close_books_reconciles_all_postings_and_is_idempotent(spark, warehouse):
    line_template = "2022-03-01,A,6000,K1,{},S,text,Ist,2022,3"
    csv_lines = [
        "header",
        line_template.format("1.0"),
        line_template.format("16"),
        line_template.format("1.555"),
    ]
    lines_df = make_df(
        spark, "journal_csv", [("f", n, line) for n, line in enumerate(csv_lines, 1)]
    )
    books = make_books(spark, [*JOURNAL, make_posting(None, "6000", 32, voucher="E")])
    corrections_df = make_df(spark, "journal_corrections", CORRECTIONS)
    target = warehouse.root.location
    for _ in range(2):
        assert collect_sorted_rows(
            closing.close_books(spark, books, lines_df, corrections_df, target)
        ) == [
            (None, None, 1, 0, 0, 0, 0, 1, 0, None, None),
            (2022, 3, 1, 2, 1, 0, 0, 0, 2, -17, None),
            (2023, 3, 2, 0, 1, 1, 0, 0, 0, None, None),
            (2024, 3, 2, 0, 0, 1, 0, 1, 0, None, None),
            (2024, 4, 0, 0, 0, 0, 1, 0, 1, -5, None),
            (2024, 5, 0, 0, 0, 0, 1, 0, 1, 6, None),
        ]
    assert collect_sorted_rows(
        warehouse.read(raw_layer.REJECTED_LINES), "line_no", "reason"
    ) == [(4, "amount")]
    duplicate_account_books = make_books(spark, [], accounts=ACCOUNTS * 2)
    with pytest.raises(ConstraintViolation):
        closing.close_books(
            spark, duplicate_account_books, lines_df, corrections_df, target
        )
    assert collect_sorted_rows(warehouse.read(star.FACT_TABLE), "amount") == [
        (1,),
        (5,),
        (6,),
        (16,),
    ]
