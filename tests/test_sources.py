"""Tests for CSV extracts, line validation, the table store and scratch tables."""

from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgermill.sources import deliveries, extracts, scratch
from ledgermill.sources.schemas import JOURNAL
from ledgermill.sources.store import Store
from tests.support import (
    make_df,
    sort_rows,
    make_posting,
    collect_sorted_rows,
    list_scratch_tables,
    setting,
)

# Synthetic edge cases for CSV quoting and parsing.
EDGE_CASE_STRINGS = [
    "a,b",
    'say "x"',
    "\\",
    '\\"',
    " edge ",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "007",
    "n/a",
]
SPECIAL_CHARACTERS = ',"\\\r\n \t\0\ufeff#a'


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20, max_size=40))
@example(
    [
        "".join(chars)
        for size in range(5)
        for chars in product(SPECIAL_CHARACTERS, repeat=size)
    ]
)
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    def make_journal_rows(normalize):
        return [
            make_posting(
                "2024-02-29",
                None,
                n,
                voucher=normalize(text),
                posting_text=normalize(text),
            )
            for n, text in enumerate([*EDGE_CASE_STRINGS, *texts])
        ]

    export_dir = str(tmp_path_factory.mktemp("export"))
    extracts.export_extracts(
        spark,
        {"journal": make_df(spark, "journal", make_journal_rows(str))},
        export_dir,
    )
    actual_df = extracts.read_extracts(spark, export_dir, ["journal"])["journal"]
    expected_df = make_df(
        spark, "journal", make_journal_rows(lambda text: text or None)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    journal = [
        make_posting("2024-02-29", "0670", "-0.5", posting_text=text)
        for text in EDGE_CASE_STRINGS
    ]
    extracts.export_extracts(
        spark, {"journal": make_df(spark, "journal", journal)}, str(tmp_path)
    )
    records = []
    for file in tmp_path.rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file, strict=True)
        assert header == list(JOURNAL)
        records += data_rows
    assert sorted(records) == sorted(
        ["2024-02-29", "V", "0670", "K1", "-0.50", "S", text, "Ist", "2024", "2"]
        for text in EDGE_CASE_STRINGS
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_extracts_accepts_file_alias_and_maps_columns_by_position(
    spark, tmp_path, line_breaks
):
    content = '\ufeffkonto,name,art\r\n0670,"Miete, kalt",\r\n4000,Erlöse,n/a\r\n'
    (tmp_path / "kontenplan.csv").write_bytes(content.encode())
    tables = extracts.read_extracts(spark, str(tmp_path), ["accounts"], line_breaks)
    assert collect_sorted_rows(tables["accounts"]) == [
        ("0670", "Miete, kalt", None),
        ("4000", "Erlöse", "n/a"),
    ]
    with pytest.raises(FileNotFoundError, match="no extract of journal"):
        extracts.read_extracts(spark, str(tmp_path))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amount", ["1,5", "1.234", "0.004", "1e3"])
def test_invalid_amount_raises_instead_of_being_coerced(spark, tmp_path, ansi, amount):
    (tmp_path / "journal.csv").write_text(
        "header\n" + VALID_LINE.replace("12.5", f'"{amount}"')
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(
        Exception, match=amount
    ):
        extracts.read_extracts(spark, str(tmp_path), ["journal"])["journal"].collect()


def test_weight_exceeding_scale_raises_instead_of_being_rounded(spark, tmp_path):
    (tmp_path / "product_weights.csv").write_text("header\n4000,P1,0.33333\n")
    with pytest.raises(Exception, match="0.33333 is no plain"):
        extracts.read_extracts(spark, str(tmp_path), ["product_weights"])[
            "product_weights"
        ].first()


def test_extract_is_splittable_unless_multiline_is_enabled(spark, tmp_path):
    def read_journal(**options):
        return extracts.read_extracts(spark, str(tmp_path), ["journal"], **options)[
            "journal"
        ]

    lines = ["header", *[VALID_LINE] * 1000]
    (tmp_path / "journal.csv").write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        partition_ids = collect_sorted_rows(read_journal(), "spark_partition_id()")
    assert len(partition_ids) == 1000 and len(set(partition_ids)) == 5

    (tmp_path / "journal.csv").write_text(
        "\n".join([*lines, VALID_LINE.replace("text", '"a\nb"')])
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_journal().select("account_id").collect()
    assert read_journal(line_breaks=True).count() == 1001


VALID_LINE = "2024-02-29,V1,4000,K1,12.5,H,text,Ist,2024,2"

# Synthetic lines mapped to their expected rejection reason (None if valid).
EXPECTED_ERROR_BY_LINE = {
    VALID_LINE: None,
    VALID_LINE + "\r": None,
    VALID_LINE.replace("text", "\U0001f600" * 200): None,
    VALID_LINE.replace("text", '"' + '""' * 200 + '"'): None,
    VALID_LINE.replace("12.5", "-9999999999999999.99"): None,
    "": "blank",
    "\r": "blank",
    " ": "shape",
    VALID_LINE + ",": "shape",
    VALID_LINE + "\r\r": "shape",
    VALID_LINE.replace("text", 'te"xt'): "shape",
    VALID_LINE.replace("text", '"te"xt'): "shape",
    VALID_LINE.replace("text", '"text'): "shape",
    VALID_LINE.replace("text", '""'): "missing",
    VALID_LINE.replace("2024-02-29", ""): "missing",
    ",".join(JOURNAL): "date",
    VALID_LINE.replace("2024-02-29", "2023-02-29"): "date",
    VALID_LINE.replace("2024-02-29", "2024-2-29"): "date",
    VALID_LINE.replace("12.5", "12.505"): "amount",
    VALID_LINE.replace("12.5", " 12.5"): "amount",
    VALID_LINE.replace("12.5", "١٢"): "amount",
    VALID_LINE.replace("12.5", "1" * 17): "amount",
    VALID_LINE + ".0": "period",
    VALID_LINE.replace("4000", "4000 "): "too_long",
    VALID_LINE.replace("text", '"' + 'a,""' * 20_000 + '"'): "too_long",
}


def test_validate_lines_reports_first_matching_rejection_reason(spark):
    lines_df = make_df(
        spark,
        "journal_csv",
        [("f", n, text) for n, text in enumerate(EXPECTED_ERROR_BY_LINE, 2)],
    )
    assert (
        dict(
            collect_sorted_rows(
                deliveries.validate_lines(lines_df), "line_text", "reason"
            )
        )
        == EXPECTED_ERROR_BY_LINE
    )


def test_valid_lines_are_parsed_and_headers_are_skipped(spark):
    quoted_line = (
        '"2024-02-29","""V""","0670"," K1","7","S","a,""b"",c\\","Ist","0024","13"\r'
    )
    lines_df = make_df(
        spark,
        "journal_csv",
        [("f", 1, VALID_LINE), ("g", 1, "?"), ("f", 2, quoted_line)],
    )
    validated_df = deliveries.validate_lines(lines_df)
    assert collect_sorted_rows(deliveries.accepted_postings(validated_df)) == [
        (
            date(2024, 2, 29),
            '"V"',
            "0670",
            " K1",
            Decimal(7),
            "S",
            'a,"b",c\\',
            "Ist",
            24,
            13,
        )
    ]
    assert collect_sorted_rows(deliveries.rejected_lines(validated_df)) == []


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n}\r" if n % 7 else "" for n in range(1, 300)] for name in "ab"
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines_df = deliveries.read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(
        lines_df, "right(file_name, 1)", "line_no", "line_text"
    ) == sort_rows(
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    )


def years(spark, *rows):
    return make_df(spark, "year int, label string", rows)


def test_publish_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path / "new"))
    with store.publish() as release:
        release.write_all(
            {"a": years(spark, (1, "old")), "b": years(spark, (1, "old"))}
        )
        assert store.snapshot().tables == []
    first_snapshot = store.snapshot()
    with pytest.raises(ZeroDivisionError), store.publish() as release:
        release.write("a", years(spark, (1, "lost")))
        raise ZeroDivisionError
    assert collect_sorted_rows(store.read("a")) == [(1, "old")]
    with store.publish() as release:
        release.write("a", years(spark, (1, "new")))
    assert [collect_sorted_rows(store.read(table)) for table in "ab"] == [
        [(1, "new")],
        [(1, "old")],
    ]
    assert collect_sorted_rows(first_snapshot.read("a")) == [(1, "old")]
    assert len(store.unused_folders()) == 2
    assert set(store.unused_folders()).isdisjoint(store.snapshot().folders("a"))


def test_partitions_support_append_overwrite_and_truncate(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.publish() as release:
        release.write("t", years(spark, (1, "a"), (2, "b"), (12, "c")), "year")
        release.append("t", years(spark, (1, "d"), (2, "e")), "year")
        release.replace_partitions("t", years(spark, (3, "f")), "year", [2, 3])
    assert collect_sorted_rows(store.read("t")) == [
        (1, "a"),
        (1, "d"),
        (3, "f"),
        (12, "c"),
    ]
    assert [folder.rpartition("/")[2] for folder in store.unused_folders()] == [
        "year=2"
    ] * 2
    with pytest.raises(
        ValueError, match="partitioned by year"
    ), store.publish() as release:
        release.append("t", years(spark, (1, "g")))
    with store.publish() as release:
        release.replace_partitions("t", years(spark), "year", [1, 3, 12])
    assert store.read("t").dtypes == years(spark).dtypes
    assert collect_sorted_rows(store.read("t")) == []


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.publish() as slow_release:
        slow_release.properties["by"] = "slow"
        with store.publish() as fast_release:
            fast_release.properties["by"] = "fast"
    assert store.snapshot().properties == {"by": "fast"}
    with pytest.raises(FileNotFoundError, match="no published table t"):
        store.read("t")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = scratch.materialize(years(spark, (1, "a"))).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_only_materialized_tables_can_be_discarded(spark):
    materialized_df = scratch.materialize(years(spark, (1, "a")))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    scratch.discard(
        materialized_df.select("year"),
        spark.read.parquet(*materialized_df.inputFiles()),
    )
    assert all(map(Path.exists, files))
    scratch.discard(materialized_df)
    assert not any(map(Path.exists, files))


def test_scratch_tables_are_deleted_on_context_exit_unless_retained(spark):
    existing_df = scratch.materialize(years(spark, (1, "a")))
    tables_before = list_scratch_tables(spark)
    with scratch.working_tables():
        with scratch.working_tables() as retain:
            retained_df = retain(scratch.materialize(scratch.materialize(existing_df)))
            with pytest.raises(ValueError, match="within the block"):
                retain(retained_df.select("year"))
        assert (
            len(list_scratch_tables(spark) - tables_before) == 1
            and retained_df.count() == 1
        )
    assert list_scratch_tables(spark) == tables_before and existing_df.count() == 1


def test_scratch_tables_are_deleted_on_failure(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(Exception, match="broken"), scratch.working_tables():
        materialized_df = scratch.materialize(years(spark, (1, "a")).coalesce(1))
        scratch.materialize(materialized_df.where("raise_error('broken') IS NULL"))
    assert list_scratch_tables(spark) == tables_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_read_prunes_unselected_partitions(spark, tmp_path):
    df = make_df(spark, "value int, part int", [(10, 1), (20, 2), (110, 11)])
    with Store(spark, str(tmp_path)).publish() as release:
        release.write("parted", df, "part")
        release.append("parted", df, "part")
        release.write("plain", df)
    pruned_df = release.read("parted", [1, 3])
    assert (
        collect_sorted_rows(pruned_df) == [(10, 1), (10, 1)]
        and len(pruned_df.inputFiles()) == 2
    )
    assert (
        collect_sorted_rows(release.read("parted", [])) == []
        and release.schema("parted") == df.schema
    )
    with pytest.raises(ValueError, match="not partitioned"):
        release.read("plain", [1])
