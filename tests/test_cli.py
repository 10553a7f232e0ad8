"""End-to-end tests for common CLI workflows."""

from __future__ import annotations

import pytest

from ledgermill.cli import main
from ledgermill.registry import load_sql_statements
from ledgermill.sources.store import Store
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_export_reload_correct_and_measure(spark, data_root, tmp_path, capsys):
    def run(command):
        return main(command.format(tables=data_root / "sf0.001", out=tmp_path).split())

    assert run("export --tables {tables} --target {out}/csv") == 0
    reload_command = "reload --source {out}/csv --tables {tables} --target {out}/mart"
    assert run(f"{reload_command} --strict") == 1
    assert "journal.amount" in capsys.readouterr().err
    assert run(reload_command) == 0
    assert "fact_journal" in capsys.readouterr().out
    assert run("correct --tables {tables} --mart {out}/mart") == 0
    measure_args = "ebit_act --by account_id --grain total --where year=2024 month!=1,2"
    assert (
        run(f"measure {measure_args} --mart {{out}}/mart --output {{out}}/answer") == 0
    )

    reference_sql = f"""SELECT account_id,
               (sum(signed_amount) FILTER (scenario_id = 'Ist'))::DECIMAL(28, 6) AS ebit_act
        FROM ({load_sql_statements()["corrected_ledger"]}) WHERE year = 2024 AND month > 2 GROUP BY ALL"""
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert_same_rows(result_df, run_sql(data_root / "sf0.001", reference_sql))


def test_measure_fails_without_published_mart(spark, tmp_path, capsys):
    assert main(["measure", "ebit_act", "--mart", str(tmp_path)]) == 1
    assert "no published table" in capsys.readouterr().err


def test_malformed_filter_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["measure", "ebit_act", "--mart", "anywhere", "--where", "year"])
    assert "neither a=x,y" in capsys.readouterr().err


def test_show_lists_queries_and_measures(capsys):
    assert main(["show", "queries"]) == main(["show", "measures"]) == 0
    output = capsys.readouterr().out
    assert "pl_statement: The yearly P&L" in output and "\nbreak_even_act\n" in output


def test_plan_verify_and_load_with_custom_settings(spark, data_root, tmp_path, capsys):
    def run(command):
        return main(command.format(tables=data_root / "sf0.001", out=tmp_path).split())

    (tmp_path / "own.toml").write_text("budget.year_factors = { 2030 = 2 }")
    assert (
        run("plan --tables {tables} --target {out}/plan --settings {out}/own.toml") == 0
    )
    row_count = (
        len(run_sql(data_root / "sf0.001", load_sql_statements()["build_plan_journal"]))
        // 3
    )
    assert run(f"verify rows={row_count} months=12 --source {{out}}/plan") == 0
    assert run("verify months=36 ebit_Ist_2022=-0.01 --source {out}/plan") == 1
    assert (
        "ebit_Ist_2022 is 0.0, expected -0.01; months is 12.0"
        in capsys.readouterr().err
    )

    assert (
        run("load-lines --source {out}/plan/extracts/journal/* --target {out}/raw") == 0
    )
    assert run("compact quarantine/journal_lines --target {out}/raw") == 0
    capsys.readouterr()
    assert run("table --target {out}/raw") == run("unused --target {out}/raw") == 0
    *tables, superseded = capsys.readouterr().out.splitlines()
    assert (
        tables == ["quarantine/journal_lines", "raw/journal"]
        and tables[0] in superseded
    )
    for name in tables:
        assert (
            run(f"table {name} --target {{out}}/raw --output {{out}}/copy/{name}") == 0
        )
    assert (
        sum(spark.read.parquet(f"{tmp_path}/copy/{name}").count() for name in tables)
        == row_count
    )


def test_handwritten_csv_files_can_be_loaded_and_queried_in_sql(
    spark, tmp_path, capsys
):
    # A single sale by a fictional company.
    files = {
        "buchungsjournal": "2024-02-29,V1,4000,K1,12.50,H,Tee,Ist,2024,2",
        "kontenplan": "4000,Tea sales,Ertrag",
        "kostenstellen": "K1,Counter,Shop,E1",
        "produktkatalog": "P1,Tea,Ware,Volumen",
        "product_weights": "4000,P1,0.5",
    }
    for name, line in files.items():
        (tmp_path / f"{name}.csv").write_text(f"header\n{line}\n")
    mart_path = str(tmp_path / "mart")
    output_path = str(tmp_path / "answer")
    assert (
        main(["reload", "--strict", "--source", str(tmp_path), "--target", mart_path])
        == 0
    )
    query = "SELECT amount, signed_amount FROM raw_journal JOIN signed_ledger USING (account_id)"
    assert main(["sql", query, "--mart", mart_path, "--output", output_path]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(12.5, 6.25)]
    capsys.readouterr()
    assert main(["folders", "mart/fact_journal", "--target", mart_path]) == 0
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 1

    excess_scale_line = files["buchungsjournal"].replace("12.50", "1.234")
    (tmp_path / "buchungsjournal.csv").write_text(f"header\n{excess_scale_line}\n")
    with pytest.raises(Exception, match="1.234 is no plain"):
        main(["reload", "--source", str(tmp_path), "--target", mart_path])
    assert collect_sorted_rows(
        Store(spark, mart_path).read("raw/journal"), "amount"
    ) == [(12.5,)]


def test_close_monthly_reports_and_draft_review(spark, data_root, tmp_path, capsys):
    def run(command):
        return main(command.format(tables=data_root / "sf0.001", out=tmp_path).split())

    assert run("close --tables {tables} --target {out}/mart") == 0
    assert run("reports --mart {out}/mart --target {out}/reports --months 2031") == 1
    assert "does not cover 2031" in capsys.readouterr().err
    assert run("reports --mart {out}/mart --target {out}/reports --months 2023:2") == 0
    scorecard = Store(spark, f"{tmp_path}/reports").read("reports/kpi_scorecard")
    assert collect_sorted_rows(scorecard, "year", "month") == [(2023, 2)] * 11
    assert run("review --tables {tables} --target {out}/draft") == 0
    draft = Store(spark, f"{tmp_path}/draft").snapshot()
    assert (
        draft.number == 1
        and "extracts/journal" in draft
        and "mart/fact_journal" in draft
    )
