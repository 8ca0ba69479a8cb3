"""Test line deduplication against an all-pairs edit distance reference."""

import random

import pytest

from order_insights.llm import plans, sql
from order_insights.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    run_reference_query,
    documents,
    generate_text,
    read_arrow_table,
)
from tests.support import assert_same_rows, sample_dir


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        diagonal, row[0] = row[0], row[0] + 1
        for j, target_char in enumerate(target, 1):
            min_cost = min(
                row[j] + 1, row[j - 1] + 1, diagonal + (source_char != target_char)
            )
            diagonal, row[j] = row[j], min_cost
    return row[-1]


def test_plan_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    expected = run_reference_query(
        sql.DEDUPLICATED_LINES, documents=read_arrow_table(data_dir, "documents")
    )
    assert_same_rows(plans.deduplicated_lines(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_drops_line_iff_within_max_edits_of_earlier_line(spark, max_edits):
    rng, seen, rows, expected = random.Random(max_edits), [], [], []
    for doc_id in range(60):
        lengths = [rng.randint(0, 5 + 3 * max_edits) for _ in range(5)]
        lines = ["".join(rng.choices("aé😀", k=length)) for length in lengths]
        retained_lines = []
        for line in lines:
            if not line or all(
                edit_distance(line, earlier) > max_edits for earlier in seen
            ):
                retained_lines.append(line)
            seen += [line] * bool(line)
        rows.append((doc_id, "\n".join(lines)))
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )
    result = drop_repeated_lines(documents(spark, rows[::-1]), max_edits)
    assert_same_rows(result.select("doc_id", "text", "n_removed").collect(), expected)


def test_handles_edge_cases_long_lines_and_edits_at_block_boundaries(spark):
    long_line = generate_text(0, 20_000)
    rows = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, " \n\n \nshared line\nown", " \n\n \nown", 1),
        (None, "shared line", "shared line", 0),
        (4, "twice over\ntwice over!", "twice over", 1),
        (4, "twice over\ntwice over!", "twice over", 1),
        (5, f"{long_line}\n{'=' * 5000}", f"{long_line}\n{'=' * 5000}", 0),
        (6, f"{long_line[:70_000]}#{long_line[70_001:]}\n{'=' * 4999}", "", 2),
    ]
    for pos in (0, 127, 128, 129, 255, 256):
        line = generate_text(pos + 1, 60)[:256]
        rows.append(
            (
                100 + pos,
                f"{line[:pos]}#{line[pos:]}\n{line}",
                f"{line[:pos]}#{line[pos:]}",
                1,
            )
        )
    docs = documents(spark, [row[:2] for row in rows])
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_removed"]
    expected = [
        (doc_id, text, *docs.columns[2:], n_removed)
        for doc_id, _, text, n_removed in rows
    ]
    assert_same_rows(result.collect(), expected)
