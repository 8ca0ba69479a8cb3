"""Tests for job outputs, logging and error handling, run through the CLI where a command exists."""

import csv
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from order_insights import cli, jobs
from order_insights.errors import GrainError
from order_insights.operators.validation import failure_summary
from order_insights.plans import (
    delivery_risk,
    integrity,
    orders,
    profiling,
    validation,
)
from order_insights.plans.sql import expand_subqueries, load_sql
from order_insights.schemas import CUSTOMERS, ITEMS, ORDERS, RAW_TABLES, SELLERS
from order_insights.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    with_read_counter,
    get_executed_plan,
    collect_sorted_rows,
    write_data_dir,
)

ORDER_CSV_ROW = (
    "o1,c1,delivered,2024-01-01 10:00:00,2024-01-01 12:00:00,,"
    "2024-01-10 00:00:01,2024-01-10 00:00:00"
)


@pytest.fixture(autouse=True)
def logs(spark, caplog):
    caplog.set_level(logging.INFO, "order_insights")


@pytest.fixture
def export(tmp_path):
    """Return a directory of header-only CSV files and a function that appends test records."""
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for schema in RAW_TABLES:
        (export_dir / f"{schema.name}.csv").write_text(",".join(schema.columns) + "\n")

    def append_records(schema, *records):
        path = export_dir / f"{schema.name}.csv"
        path.write_text(path.read_text() + "".join(f"{record}\n" for record in records))
        return path

    return export_dir, append_records


@pytest.fixture
def records_read(monkeypatch):
    """Return per-table counters of the records read after each file is opened."""
    counters, open_raw_table = {}, jobs.open_raw_table

    def open_and_count(spark, path, schema):
        table = open_raw_table(spark, path, schema)
        counted_df, counters[schema.name] = with_read_counter(table.rows)
        return table._replace(rows=counted_df)

    monkeypatch.setattr(jobs, "open_raw_table", open_and_count)
    return counters


def run(*args):
    return cli.main(list(map(str, args)))


def read_csv_output(output_dir):
    """Return the header and records from the part files in a CSV output directory."""
    parts = []
    for path in sorted(Path(output_dir).glob("part-*")):
        with open(path, encoding="utf-8", newline="") as part:
            parts.append(list(csv.reader(part)))
    return parts[0][0], [record for part in parts for record in part[1:]]


def test_validation_reports_failures_and_clean_rerun_overwrites_them(
    export, tmp_path, caplog
):
    export_dir, _ = export
    (export_dir / "shops.csv").write_text(
        "seller_state,seller_id,seller_zip_code_prefix,row_no\n"
        'VK,s1,01000,"a\nb"\n\nVK,s2,10-20,a\nV,s1,1000.0,a\n'
    )
    failures_dir = tmp_path / "new/failures"
    summary_dir = tmp_path / "new/summary"
    assert (
        run(
            "validate",
            export_dir,
            failures_dir,
            summary_dir,
            "--file",
            SELLERS.name,
            "shops.csv",
        )
        == 0
    )
    assert sorted(record[2:] for record in read_csv_output(failures_dir)[1]) == [
        ["", "column_in_dataframe", "", "seller_city", ""],
        ["", "column_in_schema", "", "row_no", ""],
        ["seller_id", "field_uniqueness", "", "s1", "0"],
        ["seller_id", "field_uniqueness", "", "s1", "2"],
        ["seller_state", "str_length(2, 2)", "0", "V", "2"],
        ["seller_zip_code_prefix", "coerce_dtype('int64')", "", "10-20", "1"],
    ]
    assert [record[-1] for record in read_csv_output(summary_dir)[1]] == [
        "2",
        "1",
        "1",
        "1",
        "1",
    ]
    assert "raw_sellers: 6 failure(s) in 3 rows" in caplog.text
    assert "raw_sellers, seller_id, field_uniqueness: 2" in caplog.text

    assert run("validate", export_dir, failures_dir, summary_dir) == 0
    assert read_csv_output(summary_dir) == (
        ["table", "column", "check", "ocorrencias"],
        [],
    )
    assert read_csv_output(failures_dir)[1] == []


def test_validation_summarises_failures_of_all_tables_in_one_scan(
    export, tmp_path, monkeypatch
):
    export_dir, append_records = export
    append_records(
        SELLERS, "s1,1000,vale,V", "s1,1000,vale,V", ",1000,vale,VK", "NA,1000,vale,VK"
    )
    append_records(ITEMS, "o,1,p,s,t,free")
    executed_plans = []

    def failure_summary_spy(failures_df):
        executed_plans.append(get_executed_plan(failures_df))
        return failure_summary(failures_df)

    monkeypatch.setattr(jobs, "failure_summary", failure_summary_spy)
    assert run("validate", export_dir, tmp_path / "failures", tmp_path / "summary") == 0
    assert read_csv_output(tmp_path / "summary")[1] == [
        ["raw_sellers", "seller_id", "field_uniqueness", "2"],
        ["raw_sellers", "seller_id", "not_nullable", "2"],
        ["raw_sellers", "seller_state", "str_length(2, 2)", "2"],
        ["raw_order_items", "freight_value", "not_nullable", "1"],
        ["raw_order_items", "price", "coerce_dtype('float64')", "1"],
    ]
    assert len(read_csv_output(tmp_path / "failures")[1]) == 8
    assert [plan.count("FileScan") for plan in executed_plans] == [1]


def test_case_variant_header_is_reported_as_extra_without_shadowing_column(
    export, tmp_path
):
    export_dir, _ = export
    (export_dir / f"{SELLERS.name}.csv").write_text(
        f"Seller_State,{','.join(SELLERS.columns)}\nVK,s1,1000,vale,TOOLONG\n"
    )
    assert run("validate", export_dir, tmp_path / "failures", tmp_path / "summary") == 0
    assert sorted(
        record[2:] for record in read_csv_output(tmp_path / "failures")[1]
    ) == [
        ["", "column_in_schema", "", "Seller_State", ""],
        ["seller_state", "str_length(2, 2)", "0", "TOOLONG", "0"],
    ]


def test_ingested_tables_remain_intact_and_auditable_after_failed_rerun(
    spark, export, tmp_path
):
    export_dir, append_records = export
    data_dir = tmp_path / "data"
    append_records(ORDERS, ORDER_CSV_ROW)
    append_records(ITEMS, 'o1,1,"p\n1",s,t,"12,50",1', "o9,1.0,p,s,t,2.5,NaN")
    (export_dir / f"{SELLERS.name}.csv").write_text(
        "seller_id,note,seller_state,seller_city\ns,x,VK,v"
    )
    assert run("ingest", export_dir, data_dir) == 0
    assert sorted(
        record[3:] for record in read_csv_output(data_dir / "ingest_failures")[1]
    ) == [
        ["coerce_dtype('float64')", "", "12,50", "0"],
        ["column_in_dataframe", "", "seller_zip_code_prefix", ""],
        ["column_in_schema", "", "note", ""],
    ]

    append_records(ITEMS, '"never closed')
    assert run("ingest", export_dir, data_dir) == 1
    assert collect_sorted_rows(read_table(spark, data_dir, ITEMS)) == [
        ("o1", 1, "p\n1", "s", "t", None, 1.0, 0),
        ("o9", 1, "p", "s", "t", 2.5, None, 1),
    ]
    audit_df = integrity.relationship_report(spark, data_dir)
    orphan_counts = dict(audit_df.select("relacao", "orfaos").collect())
    assert (orphan_counts["items -> orders"], orphan_counts["items -> sellers"]) == (
        1,
        0,
    )


def test_ingest_parses_file_once_if_all_numbers_are_valid(
    spark, export, records_read, tmp_path
):
    export_dir, append_records = export
    append_records(SELLERS, "s1,1000,vale,VK", "s1,1000,vale,VK", ",NA,,", "s2")
    assert run("ingest", export_dir, tmp_path / "data") == 0
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "data", SELLERS).select("row_no", "*")
    ) == [
        (0, "s1", 1000, "vale", "VK", 0),
        (1, "s1", 1000, "vale", "VK", 1),
        (2, None, None, None, None, 2),
        (3, "s2", None, None, None, 3),
    ]
    assert read_csv_output(tmp_path / "data/ingest_failures")[1] == []
    assert records_read[SELLERS.name].value == 4


def test_ingest_reports_all_invalid_numbers_but_not_missing_values(
    export, tmp_path, caplog
):
    export_dir, append_records = export
    valid_row = "o,1,p,s,t,1,1"
    invalid_row = ",1.5,p,s,t,free,NA"
    append_records(
        ITEMS, valid_row, invalid_row, "o,,p", "o,1,p,s,t,1, ", invalid_row, valid_row
    )
    assert run("ingest", export_dir, tmp_path / "data") == 0
    _, failures = read_csv_output(tmp_path / "data/ingest_failures")
    assert sorted((record[6], record[2], record[5]) for record in failures) == [
        ("1", "order_item_id", "1.5"),
        ("1", "price", "free"),
        ("3", "freight_value", " "),
        ("4", "order_item_id", "1.5"),
        ("4", "price", "free"),
    ]
    assert "raw_order_items, price, coerce_dtype('float64'): 2" in caplog.text


def test_ingest_writes_no_tables_if_report_cannot_be_overwritten(
    spark, export, tmp_path
):
    export_dir, _ = export
    report_dir = tmp_path / "data/ingest_failures"
    report_dir.mkdir(parents=True)
    (report_dir / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        jobs.ingest_export(spark, export_dir, tmp_path / "data")
    assert list((tmp_path / "data").iterdir()) == [report_dir]


def test_profile_accepts_arbitrary_schemas_and_rerun_overwrites_report(
    spark, tmp_path, caplog
):
    report_dir = tmp_path / "report"
    (tmp_path / "own.csv").write_text(
        "n.kg,value,time,none\n1,a,2024-01-01 00:00:00\n1.0,a,2024-01-02 00:00:00\n4,a,\n"
    )
    assert run("profile", tmp_path / "own.csv", report_dir) == 0
    assert collect_sorted_rows(spark.read.parquet(str(report_dir / "columns"))) == [
        ("own", "n.kg", "numeric", 3, 0, 2, 2, 1.0, 2.0, 4.0, False, False, False),
        ("own", "none", "empty", 3, 3, 0, 0, None, None, None, False, False, True),
        ("own", "time", "datetime", 3, 1, 2, 1, None, None, None, False, False, True),
        (
            "own",
            "value",
            "categorical",
            3,
            0,
            1,
            3,
            None,
            None,
            None,
            True,
            False,
            False,
        ),
    ]
    sections = (
        "columns findings histograms missing_patterns overview text_lengths top_values"
    )
    assert (
        sorted(path.name for path in report_dir.iterdir() if pq.read_table(path))
        == sections.split()
    )

    spark.range(2).selectExpr("map('k', id) AS tags").write.parquet(
        str(tmp_path / "unnamed")
    )
    assert run("profile", tmp_path / "unnamed", report_dir) == 0
    assert pq.read_table(report_dir / "columns")["column_name"].to_pylist() == ["tags"]

    (tmp_path / "broken.parquet").write_text("made up, and not Parquet")
    assert run("profile", tmp_path / "broken.parquet", report_dir) == 1
    assert "not a readable Parquet table" in caplog.text


def test_validation_fails_on_missing_file(export, tmp_path, caplog):
    output_dirs = tmp_path / "failures", tmp_path / "summary"
    assert (
        run("validate", export[0], *output_dirs, "--file", ORDERS.name, "absent.csv")
        == 1
    )
    assert "absent.csv" in caplog.text and not output_dirs[0].exists()


def test_build_dataset_writes_output_and_failed_rerun_preserves_it(
    export, tmp_path, caplog
):
    _, append_records = export
    input_paths = [
        append_records(ORDERS, ORDER_CSV_ROW, "o2,NA,canceled"),
        append_records(ITEMS, "o1,1,p,s,t,10.5,1", "o1,2.0,p,s,t,NaN,2"),
        append_records(CUSTOMERS, 'c1,u,01000,"vale, alto",VK'),
    ]
    output_dir = tmp_path / "dataset"
    assert run("build-dataset", *input_paths, tmp_path / "absent/dataset") == 1
    assert (
        run("build-dataset", input_paths[0], input_paths[2], input_paths[1], output_dir)
        == 1
    )
    assert "lacks the column(s) order_id" in caplog.text
    assert run("build-dataset", *input_paths, output_dir) == 0
    features = ["1", "2", "10.5", "3.0", "vale, alto", "VK", "8.5", "1", "0", "10"]
    expected = [
        ORDER_CSV_ROW.split(",") + features,
        ["o2", "", "canceled", *[""] * 5, "0", *[""] * 9],
    ]
    assert sorted(read_csv_output(output_dir)[1]) == expected

    valid_content = input_paths[1].read_bytes()
    for record, message in [
        (b'o1,3,p,s,t,"12,50",1', "12,50"),
        (b"o1,3,p\xe3o", "not UTF-8"),
    ]:
        input_paths[1].write_bytes(valid_content + record)
        assert run("build-dataset", *input_paths, output_dir) == 1
        assert (
            message in caplog.text
            and sorted(read_csv_output(output_dir)[1]) == expected
        )
    input_paths[1].write_bytes(valid_content)

    append_records(CUSTOMERS, "c9", "c9")
    assert run("build-dataset", *input_paths, output_dir) == 1
    assert "customer_id must be unique" in caplog.text
    assert sorted(read_csv_output(output_dir)[1]) == expected


@pytest.mark.parametrize(
    "plan", [orders.order_analysis_table, delivery_risk.delivery_risk_report]
)
@pytest.mark.parametrize(("n_orders", "n_customers"), [(2, 1), (1, 2)])
def test_analysis_raises_on_duplicate_keys(
    spark, tmp_path, plan, n_orders, n_customers
):
    data_dir = write_data_dir(
        tmp_path,
        raw_orders=[dict(zip(ORDERS.columns, ORDER_CSV_ROW.split(",")))] * n_orders,
        raw_customers=[{"customer_id": "unmatched"}] * n_customers,
    )
    with pytest.raises(GrainError):
        plan(spark, data_dir)


def test_order_history_logs_row_count_and_label_distribution(spark, sample, caplog):
    history_df = orders.labeled_order_history(spark, sample)
    assert f"{history_df.count()} of 3000 orders" in caplog.text
    assert caplog.text.index("is_late 0") < caplog.text.index("is_late 1")


def test_delivery_risk_report_writes_rounded_sorted_sections(
    spark, sample, tmp_path, caplog
):
    delivery_risk.delivery_risk_report(spark, sample, tmp_path)
    assert "orders: 3000 rows, 8 columns" in caplog.text
    state_rates = delivery_risk.late_rate_by_state(spark, sample).collect()
    written_rows = [
        (state, int(n), float(rate))
        for state, n, rate in read_csv_output(tmp_path / "customer_state")[1]
    ]
    assert written_rows == [
        (state, n, round(rate, 2)) for state, n, rate in state_rates
    ]
    row_counts = {
        "labels": 2,
        "promise_band": 5,
        "promised_days": 1,
        "purchase_month": 12,
    }
    row_counts.update(seller_group=2, size_medians=2, customer_state=len(state_rates))
    assert {
        path.name: len(read_csv_output(path)[1]) for path in tmp_path.iterdir()
    } == row_counts


def test_relationship_report_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        integrity.relationship_report(spark, tmp_path)


def test_items_are_split_unchanged_into_clean_and_quarantine(
    spark, sample, odd, tmp_path
):
    for data_dir in (sample, odd):
        integrity.quarantine_order_items(spark, data_dir, tmp_path)
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    assert_matches_sql(clean_df, load_sql("clean_order_items"), odd)
    rejected_sql = (
        "SELECT i.*, reasons FROM raw_order_items i JOIN {{quarantine_order_items}} USING (row_no) "
        "WHERE NOT accepted"
    )
    assert_matches_sql(quarantine_df, expand_subqueries(rejected_sql), odd)


def test_profile_orders_overwrites_previous_output(spark, sample, odd, tmp_path):
    for data_dir in (sample, odd):
        profiling.profile_orders(spark, data_dir, tmp_path)
    sections = {"columns", "overview", "top_values", "text_lengths", "missing_patterns"}
    assert {path.name for path in tmp_path.iterdir()} == sections
    assert pq.read_table(tmp_path / "overview")["n_rows"].to_pylist() == [400]


def test_failure_report_is_written_in_full_even_when_empty(spark, odd, empty, tmp_path):
    for data_dir in (odd, empty):
        failures_df = validation.validation_failure_report(spark, data_dir, tmp_path)
        header, records = read_csv_output(tmp_path / "failures")
        assert (header, len(records)) == (failures_df.columns, failures_df.count())


def test_cli_lists_plans_and_prints_or_saves_results(sample, tmp_path, capsys):
    assert run("plans") == 0
    assert "top_late_states: Rank the ten" in capsys.readouterr().out
    assert run("run", "label_distribution", sample) == 0
    assert "Atrasado" in capsys.readouterr().out
    assert run("run", "label_distribution", sample, tmp_path, "--csv") == 0
    assert len(read_csv_output(tmp_path / "label_distribution")[1]) == 2


def test_feature_generation_training_and_scoring_end_to_end(sample, tmp_path):
    assert run("run", "leakage_safe_features", sample, tmp_path) == 0
    assert run("run", "open_order_features", sample, tmp_path) == 0
    features_path, labels_path, model_path = (
        tmp_path / name for name in ("features", "labels", "model")
    )
    assert "is_late" not in pq.read_table(features_path).column_names
    assert run("train", features_path, labels_path, model_path, "--no-holdout") == 0
    assert (
        run("score", tmp_path / "open_orders", model_path, tmp_path / "predictions")
        == 0
    )
    assert (
        len(read_csv_output(tmp_path / "predictions")[1])
        == len(pq.read_table(tmp_path / "open_orders"))
        > 0
    )
