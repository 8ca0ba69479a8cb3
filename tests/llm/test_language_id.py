"""Test language identification, including accuracy on held-out documents."""

import pytest
from pyspark.sql import functions as F

from order_insights.llm import plans
from order_insights.llm.frames import bounded_sample
from order_insights.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    documents,
    generate_text,
    read_arrow_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
LATIN_TO_GREEK = str.maketrans("abcdefghijklmnopqrstuvwx", "αβγδεζηθικλμνξοπρστυφχψω")


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_arrow_table(sample, "documents").to_pylist()
    }
    rows = plans.document_languages(spark, sample).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 200 and sum(is_correct) >= 0.97 * len(is_correct)


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark):
    training_rows = [(seed, generate_text(seed, 30), "la") for seed in range(20)]
    training_rows += [
        (None, generate_text(20, 60).translate(LATIN_TO_GREEK), "el"),
        (21, None, "xx"),
        (22, "abc", None),
    ]
    model = train_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_DOCS_SCHEMA, training_rows)),
        steps=25,
    )
    assert model.languages == ("el", "la")
    mostly_greek = f"{generate_text(30, 10_000)} {generate_text(31, 20_000).translate(LATIN_TO_GREEK)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (4, mostly_greek),
        *[(None, "some words")] * 2,
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "el",
        "la",
        "la",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 0.78, 1, 1], abs=0.05
    )


def test_handles_empty_training_data_and_empty_input(spark):
    empty_df = make_df(spark, LABELLED_DOCS_SCHEMA, [])
    model = train_language_model(empty_df)
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "words")]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(empty_df, model).isEmpty()


def test_sample_is_bounded_keeps_rare_strata_and_is_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn("kind", (F.col("id") < 30).cast("string"))
    sample = collect_sorted_rows(bounded_sample(df, "id", 200, "kind"))
    assert sample == collect_sorted_rows(
        bounded_sample(df.repartition(5), "id", 200, "kind")
    )
    assert 100 < len(sample) <= 200 and sum(kind == "true" for _, kind in sample) == 30
