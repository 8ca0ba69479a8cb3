"""Task retry tests for operators that use randomness, assign row numbers or write files."""

import pytest
from pyspark import TaskContext

from order_insights.llm.corpus import get_default_tokenizer_path
from order_insights.llm.packing import pack
from order_insights.llm.sharding import shuffle_into_shards
from order_insights.llm.tokens import tokenize_and_chunk
from order_insights.llm.warc import read_warc, write_warc
from tests.llm.support import documents, generate_text
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def lose_tasks(spark, monkeypatch, tmp_path_factory):
    """Yield a callable that makes each mapInArrow stage's first task fail once, after emitting all rows."""
    failure_marker_dir = tmp_path_factory.mktemp("deaths")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_once(batches):
            yield from func(batches)
            context = TaskContext.get()
            if context.partitionId() == context.attemptNumber() == 0:
                (failure_marker_dir / str(context.stageId())).touch()
                raise OSError("A failure made up for the test")

        return original_map_in_arrow(df, run_then_fail_once, schema)

    yield lambda: monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert any(failure_marker_dir.iterdir())


def test_shuffle_is_deterministic_on_retry(spark, lose_tasks):
    ids_df = spark.range(3000, numPartitions=3)
    expected = collect_sorted_rows(shuffle_into_shards(ids_df, 4))
    lose_tasks()
    assert collect_sorted_rows(shuffle_into_shards(ids_df, 4)) == expected


def test_pages_are_archived_exactly_once_on_retry(spark, lose_tasks, tmp_path):
    pages = [(page_id, "u", generate_text(page_id, 50)) for page_id in range(30)]
    lose_tasks()
    pages_df = make_df(spark, "page_id long, url string, html string", pages).coalesce(
        2
    )
    write_warc(pages_df, tmp_path, archive_bytes=2000)
    records_df = read_warc(spark, tmp_path).select("page_id", "payload")
    assert collect_sorted_rows(records_df) == [
        (page_id, html.encode()) for page_id, _, html in pages
    ]


def test_chunks_are_packed_exactly_once_on_retry(spark, lose_tasks):
    lose_tasks()
    docs_df = documents(spark, [(doc_id, "a a a") for doc_id in range(40)])
    packed_rows = pack(
        tokenize_and_chunk(docs_df, get_default_tokenizer_path()), capacity=16
    ).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(40))
    assert sorted(16 * row.sequence_id + row.offset for row in packed_rows) == list(
        range(0, 160, 4)
    )
