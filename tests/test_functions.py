"""Tests for expression parsing, sort ordering, type normalization and recipe functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from factmill import RecipeError
from factmill.functions.clock import TimeScale
from factmill.functions.expressions import (
    NamedExpression,
    parse_named_expressions,
    split_list,
)
from factmill.functions.ordering import build_ascending_keys, parse_ordering
from factmill.functions.registry import register_standard_functions
from factmill.functions.types import normalize_types
from tests.support import table, collect_sorted_tuples


def test_split_list_splits_only_on_top_level_commas():
    text = "a, coalesce(b, c) desc, array(1, 2)[0], 'x,\\'(', `d,e` ,"
    assert split_list(text) == [
        "a",
        "coalesce(b, c) desc",
        "array(1, 2)[0]",
        "'x,\\'('",
        "`d,e`",
    ]


@pytest.mark.parametrize(
    "expression, name",
    [("Amount", "amount"), ("s.x", "x"), ("date(t.at)", "date"), ("n::int", "n")],
)
def test_infers_names_of_simple_expressions(expression, name):
    assert NamedExpression.of(expression).name == name


def test_aliases_are_trimmed_and_lowercased():
    assert [entry.name for entry in parse_named_expressions({" Cnt": "count(*)"})] == [
        "cnt"
    ]


@pytest.mark.parametrize(
    "entries",
    [["a + b"], ["s.x", "t.X"], [{"alias": "x"}], [{"expression": "x", "aliass": "y"}]],
)
def test_rejects_invalid_expression_lists(entries):
    with pytest.raises(RecipeError):
        parse_named_expressions(entries)


def test_nulls_sort_as_largest_by_default():
    terms = parse_ordering("a, b DESC, c desc nulls last, description nulls first")
    assert [(term.expression, term.descending, term.nulls_first) for term in terms] == [
        ("a", False, False),
        ("b", True, True),
        ("c", True, False),
        ("description", False, True),
    ]


@pytest.mark.parametrize(
    "data_type, values",
    [
        ("bigint", [-(2**63), -1, 0, 2**63 - 1]),
        ("double", [float("-inf"), -1.5, 0.0, float("inf"), float("nan")]),
        ("decimal(38,10)", [Decimal("-1e-10"), Decimal(0), Decimal("9" * 28)]),
        (
            "decimal(38,10)",
            [Decimal(f"{sign}1{'0' * 36}{n}e-10") for sign in "+-" for n in "213"],
        ),
        (
            "decimal(38,0)",
            [Decimal(f"{sign}{'9' * 37}{n}") for sign in "+-" for n in (8, 7, 9)],
        ),
        (
            "decimal(38,38)",
            [Decimal(f"{sign}0.{'9' * 37}{n}") for sign in "+-" for n in (8, 7, 9)],
        ),
        ("string", ["", "a", "a ", "ab", "b", "ｚ", "\U0001d433"]),
        ("boolean", [False, True]),
        ("date", [dt.date(1969, 12, 31), dt.date(2020, 1, 1)]),
        (
            "timestamp",
            [dt.datetime(1969, 1, 1), dt.datetime(1969, 1, 1, microsecond=1)],
        ),
    ],
)
def test_ascending_keys_reproduce_every_ordering(spark, data_type, values):
    df = table(spark, f"id int, v {data_type}", enumerate([None, *values]))
    for ordering in ("v", "v desc", "v nulls first", "v desc nulls last"):
        expected = df.orderBy(parse_ordering(ordering)[0].sort_order())
        actual = df.orderBy(struct(*build_ascending_keys(df, ordering)))
        assert actual.select("id").collect() == expected.select("id").collect()


def test_time_scale_rejects_mixed_date_and_numeric_columns(spark):
    df = table(spark, "day date, at timestamp, n int")
    assert TimeScale.shared_by((df, "day"), (df, "at")) is TimeScale.SECONDS
    with pytest.raises(RecipeError, match="date, int"):
        TimeScale.shared_by((df, "day"), (df, "n"))


def test_normalize_types_casts_known_types_and_preserves_others(spark):
    df = spark.sql(
        "select true `a.b`, 1Y tiny, 0.1D real, double('NaN') nan, x'00AB' raw, array(0.5D) list,"
        " interval 1 hour span, timestamp '2020-01-01 00:00:00.000001' at"
    )
    normalized = normalize_types(df)
    assert normalized.columns == df.columns
    assert [data_type for _, data_type in normalized.dtypes] == [
        *("int", "smallint", "decimal(38,10)", "decimal(38,10)", "string"),
        *("array<double>", "interval hour", "timestamp_ntz"),
    ]
    assert collect_sorted_tuples(normalized)[0][:5] == (
        1,
        1,
        Decimal("0.1"),
        None,
        "\\x00ab",
    )
    assert dict(normalize_types(df, float_type="double").dtypes)["real"] == "double"


def test_read_amount_parses_only_plain_decimal_numbers(spark):
    valid_inputs = {
        " +15 ": "15",
        ".75": ".75",
        "60.": "60",
        "-1E2": "-100",
        "5e-11": "1e-10",
    }
    valid_inputs |= {"1e-9999999": "0", "9999999999": "9999999999"}
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "Infinity",
        "12,50",
        "1d",
        "0x1",
        "7\n",
        "\t7",
        "٧",
    ]
    invalid_inputs += ["1e10", "1e999"]
    register_standard_functions(spark)
    df = table(
        spark, "text string", [(text,) for text in (*valid_inputs, *invalid_inputs)]
    )
    amounts = dict(collect_sorted_tuples(df, "text", "read_amount(text)"))
    assert amounts == dict.fromkeys(invalid_inputs) | {
        k: Decimal(v) for k, v in valid_inputs.items()
    }
