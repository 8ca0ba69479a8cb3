"""Test suffix arrays and contamination detection against brute-force references."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from order_insights.llm import plans, sql
from order_insights.llm.decontamination import measure_contamination, longest_matches
from order_insights.llm.suffix_array import SuffixArray
from tests.llm.support import (
    run_reference_query,
    documents,
    generate_text,
    read_arrow_table,
    make_text_table,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(1, 2), min_size=1)
)
@settings(deadline=None, database=None)
def test_suffix_array_search_matches_linear_scan(text, pattern):
    def find_prefix_positions(length):
        return [i for i in range(len(text)) if text[i : i + length] == pattern[:length]]

    index = SuffixArray(np.array([*text, 0]))
    query = np.array([*pattern, 0]), np.array([0]), np.array([len(pattern)])
    [longest], [position] = index.longest_matches(*query)
    assert longest == max([0, *filter(find_prefix_positions, range(len(pattern) + 1))])
    assert not longest or position in find_prefix_positions(longest)
    [first], [count] = index.occurrences(*query)
    assert sorted(index.suffixes[first : first + count]) == find_prefix_positions(
        len(pattern)
    )


def test_plan_matches_reference_sql(spark, sample):
    tables = {
        name: read_arrow_table(sample, name) for name in ("documents", "benchmark")
    }
    expected = run_reference_query(sql.BENCHMARK_CONTAMINATION, **tables)
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(plans.benchmark_contamination(spark, sample).collect(), expected)


def test_overlapping_hits_across_blocks_are_counted_once(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", [5, 1], k=rng.randint(0, 80))) for _ in range(60)
    ]
    items = [
        ", ".join(rng.choices("AB", [3, 1], k=rng.randint(6, 30))) for _ in range(12)
    ]
    docs = make_text_table("doc_id", texts)
    benchmark = make_text_table("item_id", items)
    result = measure_contamination(
        *map(spark.createDataFrame, (docs, benchmark)), block_bytes=250
    )
    rows = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, _, n_hit, item_ids, contaminated in result.collect()
    ]
    expected = run_reference_query(
        sql.BENCHMARK_CONTAMINATION, documents=docs, benchmark=benchmark
    )
    assert_same_rows(rows, expected)


def test_contamination_edge_cases_and_threshold(spark):
    question = generate_text(0, 20)
    items = [(1, question), (1, question), (2, None), (3, "?!"), (None, "Zq9")]
    rows = [
        (1, None, 0, [], [], False),
        (2, "...", 0, [], [], False),
        (None, f"{generate_text(1, 19)} zQ9.", 20, [(19, 1, None)], [], True),
        (4, f"{generate_text(1, 20)} zq9", 21, [(20, 1, None)], [], False),
        (
            5,
            f"{generate_text(2, 100_000)} {question}",
            100_020,
            [(100_000, 20, "1")],
            ["1"],
            False,
        ),
        (6, generate_text(0, 12), 12, [], [], False),
        (7, generate_text(0, 13), 13, [(0, 13, "1")], ["1"], True),
    ]
    docs = documents(spark, [row[:2] for row in rows] + [rows[-1][:2]])
    result = (
        measure_contamination(docs, make_df(spark, ITEMS_SCHEMA, items))
        .drop("n_hit")
        .collect()
    )
    assert len(result) == len(rows)
    assert {row[0]: row[1:] for row in result} == {row[0]: row[2:] for row in rows}
    assert measure_contamination(docs, make_df(spark, ITEMS_SCHEMA, [])).filter(
        "n_hit = 0"
    ).count() == len(rows)


def test_longest_matches_returns_length_and_position_per_suffix(spark):
    docs = documents(spark, [(1, "x red green y"), (2, "x y green blue black")])
    matches = longest_matches(
        docs, make_df(spark, ITEMS_SCHEMA, [(7, "red green blue white")])
    )
    assert collect_sorted_rows(matches) == [
        ("7", 0, 2, 1, 1),
        ("7", 1, 2, 2, 2),
        ("7", 2, 1, 2, 3),
    ]


def test_longest_matches_handles_edge_cases_and_empty_tables(spark):
    docs = documents(spark, [(1, None), (2, ""), *[(None, "red green")] * 2])
    items = make_df(
        spark, ITEMS_SCHEMA, [(None, "red green"), (None, "red"), (8, None)]
    )
    expected = [(None, 0, 2, None, 0), (None, 1, 1, None, 1)]
    assert_same_rows(longest_matches(docs, items).collect(), expected)
    assert longest_matches(docs, items.limit(0)).isEmpty()
    assert longest_matches(docs.limit(0), items).isEmpty()
    assert measure_contamination(docs.limit(0), items).isEmpty()
