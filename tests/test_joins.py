"""Tests for join cardinality checks, grain validation and null key handling."""

import pytest

from order_insights.errors import GrainError
from order_insights.operators import joins
from order_insights.operators.integrity import audit_relationship
from order_insights.rules import Relationship
from order_insights.schemas import ITEMS, ORDERS
from tests.support import make_df, collect_sorted_rows


def keys(spark, *values):
    return make_df(spark, "k string", [(value,) for value in values])


def table(spark, *values):
    return make_df(
        spark, "k string, v int", [(value, n) for n, value in enumerate(values)]
    )


def test_null_keys_match_in_many_to_one_join_but_not_lookup_join(spark):
    left_df = keys(spark, "a", None, "")
    right_df = table(spark, "a", None)
    assert set(collect_sorted_rows(joins.join_lookup(left_df, right_df, "k"))) == {
        ("a", 0),
        (None, None),
        ("", None),
    }
    assert set(collect_sorted_rows(joins.join_many_to_one(left_df, right_df, "k"))) == {
        ("a", 0),
        (None, 1),
        ("", None),
    }


@pytest.mark.parametrize("repeated", ["unmatched", None])
def test_many_to_one_join_raises_on_duplicate_right_key(spark, repeated):
    with pytest.raises(GrainError, match="right side"):
        joins.join_many_to_one(
            keys(spark, "a"), table(spark, "a", repeated, repeated), "k"
        )


def test_only_one_to_one_join_raises_on_duplicate_left_key(spark):
    left_df = keys(spark, "a", "a")
    right_df = table(spark, "a")
    assert joins.join_many_to_one(left_df, right_df, "k").count() == 2
    with pytest.raises(GrainError, match="left side"):
        joins.join_one_to_one(left_df, right_df, "k")


def test_require_grain_raises_on_missing_rows(spark):
    joins.require_grain(keys(spark, "a", None), "k", 2, "the result")
    with pytest.raises(GrainError, match="2 rows instead of 3"):
        joins.require_grain(keys(spark, "a", None), "k", 3, "the result")


@pytest.mark.parametrize(
    ("parent", "optional", "expected"),
    [
        (["a", None], False, (0, 1, 3)),
        (["a", "a"], False, (2, 1, 3)),
        (["b"], True, (1, 0, 1)),
    ],
)
def test_audit_treats_null_as_key_unless_relationship_is_optional(
    spark, parent, optional, expected
):
    tables = {
        ITEMS.name: keys(spark, "a", None, None),
        ORDERS.name: keys(spark, *parent),
    }
    relationship = Relationship("link", ITEMS, "k", ORDERS, "k", optional)
    assert collect_sorted_rows(audit_relationship(tables, relationship)) == [
        ("link", *expected)
    ]
