"""Delivered CSV texts. All of them, the broken ones too, are made up for the tests."""

from itertools import product

from order_insights.plans.csv_exchange import csv_items_validated, csv_orders_typed
from order_insights.schemas import ITEMS, ORDERS
from order_insights.sources import csv_drops
from tests.support import make_df, collect_sorted_rows, write_data_dir


def parse_by_hand(text):
    """Parse CSV with a reference RFC 4180 state machine; return (error, None) or (None, records)."""
    text = text.removeprefix("\ufeff") + "\r\n"
    records = []
    fields = []
    field = ""
    state = "start"
    pos = 0
    while pos < len(text):
        char = text[pos]
        if state != "quoted" and text.startswith("\r\n", pos):
            char, pos = "\n", pos + 1
        pos += 1
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"':
            if state == "plain":
                return csv_drops.BROKEN_QUOTING, None
            state, field = "quoted", field + '"' * (state == "closed")
        elif char in ",\n":
            if char == "," or fields or state != "start":
                fields.append(field)
            if char == "\n" and fields:
                records, fields = [*records, fields], []
            field, state = "", "start"
        elif state == "closed":
            return csv_drops.BROKEN_QUOTING, None
        else:
            state, field = "plain", field + char
    if state == "quoted":
        return csv_drops.BROKEN_QUOTING, None
    if not records:
        return csv_drops.EMPTY, None
    if max(map(len, records)) > len(records[0]):
        return csv_drops.TOO_MANY_FIELDS, None
    return None, records


def parse(spark, texts):
    drops_df = make_df(
        spark, "drop_id bigint, csv_text string", list(enumerate(texts))
    ).repartition(8)
    return [
        (row.problem, None if row.problem else [row.header, *row.records])
        for row in sorted(csv_drops.parse_drops(drops_df).collect())
    ]


def write_csv_drops(data_dir, target_table, texts):
    rows = [
        {"drop_id": i, "target_table": target_table, "csv_text": text}
        for i, text in enumerate(texts)
    ]
    return write_data_dir(data_dir, csv_drops=rows)


def test_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\r\n', repeat=length)
    ]
    texts += ["\ufeff" + text for text in texts[:200]] + ["\ufeff\ufeffa"]
    assert parse(spark, texts) == list(map(parse_by_hand, texts))


def test_parses_large_fields_and_files_without_truncation(spark):
    long_field = 'x""y,\r\n' * 100_000
    texts = [
        f'a,b\n"{long_field}",end',
        "a,b\n" + '"1",\r2\n' * 100_000,
        f'a\n"{long_field}',
    ]
    [(_, long_field_records), (_, large_file_records), (error, _)] = parse(spark, texts)
    assert long_field_records[1] == [long_field.replace('""', '"'), "end"]
    assert large_file_records[1:] == [["1", "\r2"]] * 100_000
    assert error == csv_drops.BROKEN_QUOTING


def test_rejected_order_files_are_reported_with_reason(spark, tmp_path):
    header = ",".join(ORDERS.columns)
    texts = [
        f"{header}\no1",
        "",
        f'{header}\n"o1',
        "a\n1,2",
        header.replace("order_approved_at", "x"),
    ]
    data_dir = write_csv_drops(tmp_path / "data", ORDERS.name, texts)
    loaded_df = csv_orders_typed(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(loaded_df.select("drop_id", "order_id")) == [(0, "o1")]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/rejected_files"))
    ) == [
        (1, csv_drops.EMPTY),
        (2, csv_drops.BROKEN_QUOTING),
        (3, csv_drops.TOO_MANY_FIELDS),
        (4, "lacks order_approved_at"),
    ]


def test_validation_reports_all_failures_and_rejects_entire_file(spark, tmp_path):
    header = ",".join(ITEMS.columns)
    valid_row = "o,1.0,p,s,t,1e1,0"
    texts = [
        f"{header}\n{valid_row}",
        f"{header}\n{valid_row}\nNA,1.5,p,s,t,0,inf",
        header.replace("price", "Price") + f"\n{valid_row}",
        '"',
    ]
    accepted_df = csv_items_validated(
        spark, write_csv_drops(tmp_path / "data", ITEMS.name, texts), tmp_path
    )
    assert collect_sorted_rows(accepted_df) == [
        (0, 0, "o", 1, "p", "s", "t", 10.0, 0.0)
    ]
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "item_file_failures")))
    ) == {
        (1, 1, "order_id", "not_nullable", None),
        (1, 1, "order_item_id", "coerce_dtype('int64')", "1.5"),
        (1, 1, "price", "greater_than(0)", "0.0"),
        (1, 1, "freight_value", "coerce_dtype('float64')", "inf"),
        (2, None, None, "column_in_schema", "Price"),
        (2, None, None, "column_in_dataframe", "price"),
        (3, None, None, "loadable", csv_drops.BROKEN_QUOTING),
    }
