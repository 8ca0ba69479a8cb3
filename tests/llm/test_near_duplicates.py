"""Test near-duplicate grouping and connected components against brute-force references."""

import random

from order_insights.llm import plans, sql
from order_insights.llm.components import connected_components
from order_insights.llm.near_duplicates import near_duplicate_groups
from tests.llm.support import (
    run_reference_query,
    documents,
    generate_text,
    read_arrow_table,
    make_text_table,
)
from tests.support import assert_same_rows, make_df


def test_plan_matches_brute_force_groups(spark, sample):
    expected = run_reference_query(
        sql.NEAR_DUPLICATES, documents=read_arrow_table(sample, "documents")
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(plans.near_duplicates(spark, sample).collect(), expected)


def test_finds_all_pairs_when_buckets_span_multiple_tiles(spark):
    # These texts share 60 shingles. A pair with 10 unique shingles each just meets the similarity
    # threshold; with 11 it falls just short.
    passage = generate_text(0, 64)
    unique_word_counts = [10, 10, *[11] * 30, *[30] * 150]
    texts = [
        f"{passage} {generate_text(seed, count)}"
        for seed, count in enumerate(unique_word_counts, 1)
    ]
    texts += [f"{generate_text(500, 200)} {i}" for i in range(60)]
    expected = run_reference_query(
        sql.NEAR_DUPLICATES, documents=make_text_table("doc_id", texts)
    )
    assert sum(not is_kept for *_, is_kept in expected) == 1 + 59
    groups = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), tile_size=1
    )
    assert_same_rows(groups.collect(), expected)


def test_assigns_edge_case_rows_to_expected_groups(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two words", 1, 4),
        (5, "two\tWORDS ", 1, 4),
        (5, "two\tWORDS ", 1, 4),
        (None, "two words", 1, None),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (-8, long_text, 99_996, -8),
        (9, f"{long_text} more", 99_997, -8),
        (9, "a a a a a a a a", 1, -8),
        (10, "a a a a a", 1, -8),
    ]
    groups = near_duplicate_groups(documents(spark, [row[:2] for row in rows]))
    assert_same_rows(
        groups.collect(),
        [
            (doc_id, n_shingles, root, doc_id == root)
            for doc_id, _, n_shingles, root in rows
        ],
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (60, None),
    ]
    roots = connected_components(make_df(spark, "one long, other long", edges * 2))
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert_same_rows(roots.collect(), expected)
