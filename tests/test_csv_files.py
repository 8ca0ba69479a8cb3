"""Reading and writing CSV files. Their contents, the broken ones too, are made up for the tests."""

import csv
import gzip
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from order_insights.errors import EmptyFileError, MalformedFileError
from order_insights.functions.cells import MISSING_MARKERS
from order_insights.functions.delivery import ORDER_TIMES
from order_insights.schemas import ITEMS, ORDERS
from order_insights.sources.csv_exports import load_order_tables
from order_insights.sources.csv_files import (
    read_csv,
    read_csv_text,
    read_saved_csv,
    write_csv,
)
from order_insights.sources.csv_records import read_lines
from tests.support import configured, get_executed_plan, make_df, collect_sorted_rows

ORDER_CSV_ROW = "o1,c1,delivered,2024-01-01 10:00:00,2024-01-01 11:00:00,,a confirmar,2024-01-10 00:00:00"


@pytest.fixture
def file(tmp_path):
    def write_file(text, name="table.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
        return tmp_path / name

    return write_file


@pytest.fixture
def exports(file):
    return [
        file(",".join(ORDERS.columns) + f"\n{ORDER_CSV_ROW}\n", "orders.csv"),
        file("order_id,product_id\no1,007\n", "items.csv"),
        file("customer_id,customer_city\nc1,vale\n", "customers.csv"),
    ]


def random_records(alphabet, count):
    rng = random.Random(3)

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 9, 150])))

    return [(generate_text(), str(index), generate_text()) for index in range(count)]


def as_read(record):
    return tuple(None if value in MISSING_MARKERS else value for value in record)


def test_order_tables_load_with_parsed_timestamps(spark, exports):
    orders, items, customers = load_order_tables(spark, *exports)
    assert orders.columns == ORDERS.columns
    assert {dict(orders.dtypes)[name] for name in ORDER_TIMES} == {"timestamp_ntz"}
    assert collect_sorted_rows(orders)[0][4:7] == (datetime(2024, 1, 1, 11), None, None)
    assert (collect_sorted_rows(items), collect_sorted_rows(customers)) == (
        [("o1", "007")],
        [("c1", "vale")],
    )


def test_load_raises_on_missing_file(spark, exports, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        load_order_tables(spark, tmp_path / "absent.csv", *exports[1:])


def test_load_raises_on_missing_order_timestamp_column(spark, exports):
    with pytest.raises(MalformedFileError, match="order_approved_at"):
        load_order_tables(spark, exports[1], *exports[1:])


@pytest.mark.parametrize("text", ["", "\n\r\n", "\ufeff"])
def test_read_raises_on_empty_file(spark, file, text):
    with pytest.raises(EmptyFileError):
        read_csv_text(spark, file(text))


@pytest.mark.parametrize(
    "text",
    [
        "a,b\n1,2,3",
        'a,b\n"1\n",2,3',
        'a,b\n"1\n",2\n1,2,3',
        'a,b\n"1,2\n3,4',
        'a,b\n1"x,2\n3,4"',
        'a,b\n"1"x,2',
    ],
)
def test_read_raises_on_malformed_file(spark, file, text):
    with pytest.raises(MalformedFileError):
        read_csv_text(spark, file(text))


@pytest.mark.parametrize("value", ["1", '"1\n"'])
def test_read_raises_on_mismatched_part_file_headers(spark, file, value):
    file(f"a,b\n{value},2\n", "parts/0.csv")
    with pytest.raises(MalformedFileError, match="different headers"):
        read_csv_text(spark, file("b,a\n1,2\n", "parts/1.csv").parent)


@pytest.mark.parametrize("last", ["z", "z\r\n\r\nz"])
def test_single_line_and_multiline_reads_use_same_dialect(spark, file, last):
    lines = [
        "\ufeff",
        '"a",b',
        "",
        r' 1 ,"x ""y"", \"',
        "  ",
        "short",
        'NA,""',
        "a,b",
        ",",
    ]
    text = "\r\n".join([*lines, f'#,"{last}"'])
    rows = read_csv_text(spark, file(text), "position").orderBy("position").collect()
    assert list(map(tuple, rows)) == [
        (" 1 ", 'x "y", \\', 0),
        ("short", None, 1),
        (None, None, 2),
        ("a", "b", 3),
        (None, None, 4),
        ("#", last, 5),
    ]


@pytest.mark.parametrize("alphabet", ['ab ,"é', 'a ,"\n\n\r😀'])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_row_positions_are_exact_across_input_splits(
    spark, tmp_path, alphabet, line_end
):
    records = random_records(alphabet, 240)
    for part in range(3):
        with open(
            tmp_path / f"part-{part}.csv", "w", encoding="utf-8", newline=""
        ) as part_file:
            rows = [("a", "n", "b"), *records[120 * part : 120 * (part + 1)]]
            csv.writer(part_file, lineterminator=line_end).writerows(rows)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 157}):
        assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 50
        rows = read_csv_text(spark, tmp_path, "position").orderBy("position").collect()
    assert list(map(tuple, rows)) == [
        (*as_read(record), n) for n, record in enumerate(records)
    ]


def test_lines_inside_quotes_are_not_validated_as_records(spark, file):
    note = "\n" + "o1,not a price,too wide\n" * 20
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        df = read_csv(
            spark, file("\n" * 120 + f'order_id,price\n"{note}",1\no2,2\n'), ITEMS
        )
        assert collect_sorted_rows(df) == [(note, 1.0), ("o2", 2.0)]
        with pytest.raises(
            MalformedFileError, match="record 1 of .* price is not float64: x"
        ):
            read_csv(
                spark, file(f'order_id,price\n"{note}",1\no2,x\n', "bad.csv"), ITEMS
            )


def test_reads_multiline_header(spark, file):
    assert read_csv(spark, file('"a\nb",price\nx,1\n'), ITEMS).columns == [
        "a\nb",
        "price",
    ]
    with pytest.raises(MalformedFileError, match="price is not float64: y"):
        read_csv(spark, file('"a\nb",price\nx,y\n', "bad.csv"), ITEMS)


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "table.csv.gz").write_bytes(gzip.compress(b'a,b\n"1\n2",3\n'))
    assert collect_sorted_rows(read_csv_text(spark, tmp_path / "table.csv.gz")) == [
        ("1\n2", "3")
    ]


def test_duplicate_blank_and_special_headers_get_unique_column_names(spark, file):
    df = read_csv_text(
        spark, file("a,a,A,,x.y,record,value\n1,2,3,4,5,6,7"), "position"
    )
    assert df.columns == [
        "a",
        "a_1",
        "A_2",
        "_c3",
        "x.y",
        "record",
        "value",
        "position",
    ]
    assert collect_sorted_rows(df) == [("1", "2", "3", "4", "5", "6", "7", 0)]


def test_types_are_inferred_from_all_values(spark, file):
    df = read_csv(spark, file("a,b,c,d\n" + "01,1,1,\n" * 5000 + " 2,,x,\n"))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]
    assert collect_sorted_rows(df.distinct()) == [
        (1, 1.0, "1", None),
        (2, None, "x", None),
    ]


def test_read_raises_on_invalid_number_in_declared_column(spark, file):
    for order_id in ("o1", '"o\n1"'):
        with pytest.raises(
            MalformedFileError, match="record 1 of .* price is not float64: 12,50"
        ):
            read_csv(spark, file(f'order_id,price\no0,NA\n{order_id},"12,50"\n'), ITEMS)


@pytest.mark.parametrize("city", ["são paulo", '"são\npaulo"'])
def test_read_raises_on_invalid_utf8(spark, tmp_path, city):
    (tmp_path / "table.csv").write_bytes(f"id,city\n1,{city}\n".encode("latin-1"))
    with pytest.raises(MalformedFileError, match="table.csv is not UTF-8"):
        read_csv_text(spark, tmp_path / "table.csv")


@pytest.mark.parametrize(("last", "copied"), [("z", 0), ('"y\nz"', 1)])
def test_only_multiline_records_are_materialized(spark, file, last, copied):
    df = read_csv_text(spark, file("a,b\n" + "1,x\n" * 100 + f"2,{last}\n"), "position")
    scratch_files = [path for path in df.inputFiles() if path.endswith(".parquet")]
    assert sum(spark.read.parquet(path).count() for path in scratch_files) == copied
    assert "Exchange hashpartitioning" not in get_executed_plan(df)


def test_row_positions_raise_if_input_splits_change(spark, file):
    df = read_csv_text(spark, file("a\n" + "1\n" * 100), "position")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        with pytest.raises(PySparkException, match="changed after it was opened"):
            df.collect()


def test_values_round_trip_through_csv(spark, tmp_path):
    records = random_records('a ,"\\\n\r\t#\x00\ufeffé😀', 400) + [("NA", "x", "null")]
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 1, 0, 0, 0, 5), None]
    rows = [(*record, n, n / 7, timestamps[n % 3]) for n, record in enumerate(records)]
    df = make_df(
        spark, "a string, n string, b string, i bigint, x double, t timestamp_ntz", rows
    )
    write_csv(df.repartition(3), tmp_path / "out")
    saved_df = read_saved_csv(spark, tmp_path / "out", df.schema)
    assert saved_df.dtypes == df.dtypes
    assert [tuple(row) for row in saved_df.orderBy("i").collect()] == list(
        map(as_read, rows)
    )


def test_single_column_round_trip_preserves_blank_rows(spark, tmp_path):
    df = make_df(spark, "a string", [("x",), (None,), (" ",)])
    write_csv(df, tmp_path / "out")
    assert collect_sorted_rows(
        read_saved_csv(spark, tmp_path / "out", df.schema)
    ) == collect_sorted_rows(df)


def test_overwrite_with_empty_dataframe_leaves_only_header(spark, tmp_path):
    df = make_df(spark, "a bigint, b string", [(1, "x"), (2, "y")])
    write_csv(df, tmp_path / "out")
    write_csv(df.limit(0), tmp_path / "out")
    assert [part.read_text() for part in (tmp_path / "out").glob("part-*")] == ["a,b\n"]


def test_write_raises_on_missing_parent_directory(spark, tmp_path):
    with pytest.raises(OSError):
        write_csv(spark.range(1), tmp_path / "absent" / "out")
    assert not (tmp_path / "absent").exists()


def test_write_does_not_overwrite_unrelated_files(spark, file):
    unrelated_file = file("keep me")
    for path in (unrelated_file, unrelated_file.parent):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), path)
    assert unrelated_file.read_text() == "keep me"
