"""Tests for running corpus plans from the command line."""

import pyarrow as pa
import pyarrow.parquet as pq

from order_insights.llm.__main__ import main
from tests.llm.support import make_text_table, write_corpus


def test_plan_writes_result_table_alongside_output_files(spark, tmp_path):
    pages = pa.table(
        {"page_id": [1, 2], "url": ["a", "b"], "html": ["<p>same", "<p>same"]}
    )
    data_dir = write_corpus(
        tmp_path, pages=pages, documents=make_text_table("doc_id", ["one"])
    )
    output_dir = tmp_path / "out"
    assert main(["archived_pages", data_dir, str(output_dir)]) == 0
    assert main(["document_shards", data_dir, str(output_dir)]) == 0
    records = pq.read_table(output_dir / "archived_pages").sort_by("page_id")
    assert records["record_type"].to_pylist() == ["response", "revisit"]
    assert list((output_dir / "archives").glob("*.warc.zst"))
    assert pq.read_table(output_dir / "document_shards")["size"].to_pylist() == [4]


def test_missing_table_prints_error_and_returns_exit_code_one(spark, tmp_path, capsys):
    assert main(["page_texts", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "pages.parquet" in capsys.readouterr().err
