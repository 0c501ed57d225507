import math
import struct
from datetime import date, datetime

import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.functions.dates import (
    at_hour,
    date_literal,
    week_start,
    interval_to_seconds,
)
from feedgauge.functions.distributions import (
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from feedgauge.functions.formatting import format_metric
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.labels import age_band, gender_label
from feedgauge.functions.ratios import ratio, relative_change, smooth_ctr

with_few_examples = settings(max_examples=10, deadline=None, derandomize=True)


def evaluate(spark, expression, data_type="int", values=(0,)):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_gender_label_maps_only_zero_to_female(spark):
    labels = evaluate(spark, gender_label("x"), "int", [0, 1, 2, -1, None])
    assert labels == ["female", "male", "male", "male", "male"]


def test_age_band_boundaries(spark):
    ages = [None, 19, 20, 59, 60, 65, 66]
    default_bands = evaluate(spark, age_band("x"), "int", ages)
    custom_bands = evaluate(spark, age_band("x", old_from=66), "int", ages)
    assert default_bands == ["young"] * 2 + ["adult"] * 2 + ["old"] * 3
    assert custom_bands == ["young"] * 2 + ["adult"] * 4 + ["old"]


def test_division_by_zero_returns_null(spark):
    assert evaluate(spark, ratio(F.lit(1), "x", 100), "int", [0, 8, None]) == [
        None,
        12.5,
        None,
    ]
    assert evaluate(spark, relative_change(F.lit(3), "x"), "int", [0, 2]) == [None, 0.5]


def test_smoothing_adds_pseudo_views_at_prior_ctr(spark):
    assert evaluate(spark, smooth_ctr(F.lit(1), "x", F.lit(0.2)), "int", [2]) == [2 / 7]
    assert evaluate(spark, smooth_ctr(F.lit(1), "x", F.lit(0.2), 0), "int", [2, 0]) == [
        0.5,
        None,
    ]


@with_few_examples
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=20), st.integers(1, 1000))
@example(list(range(20)), 50)
def test_hash_bucket_matches_unsigned_xxhash64_with_seed_zero(spark, ids, num_buckets):
    expected = [
        xxhash.xxh64_intdigest(struct.pack("<q", key)) % num_buckets for key in ids
    ]
    assert evaluate(spark, hash_bucket("x", num_buckets), "long", ids) == expected


@with_few_examples
@given(st.lists(st.floats(-1e9, 1e9), min_size=20))
@example([step / divisor for step in range(-3000, 3000) for divisor in (1000, 80000)])
def test_format_metric_matches_python_rounding(spark, values):
    for style, pattern in (("decimal", "{:.2f}"), ("change", "{:+.2%}")):
        formatted = evaluate(spark, format_metric("x", style), "double", values)
        assert formatted == [pattern.format(value) for value in values]


def test_format_metric_renders_counts_as_digits_and_nulls_without_unit(spark):
    assert evaluate(spark, format_metric("x", "count"), "long", [2**62 + 1]) == [
        str(2**62 + 1)
    ]
    assert evaluate(spark, format_metric("x", "percent"), "double", [1.0, None]) == [
        "1.00%",
        "n/a",
    ]


def test_student_t_p_value_matches_closed_forms(spark):
    t_stats = [0.0, 1e-9, 0.5, -1.0, 2.0, 300.0]
    closed_forms = {
        1.0: lambda t: 1 - 2 * math.atan(abs(t)) / math.pi,
        2.0: lambda t: 1 - abs(t) / math.sqrt(2 + t * t),
        1e9: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    for dof, closed_form in closed_forms.items():
        actual = evaluate(
            spark, student_t_two_sided_p_value("x", F.lit(dof)), "double", t_stats
        )
        assert actual == pytest.approx([closed_form(t) for t in t_stats], rel=1e-6)
    assert evaluate(
        spark, student_t_two_sided_p_value("x", F.lit(3.0)), "double", [None]
    ) == [None]


def test_normal_p_value_is_capped_at_one(spark):
    actual = evaluate(
        spark, normal_two_sided_p_value("x"), "double", [-0.3, 1.959964, None]
    )
    assert actual == [1.0, pytest.approx(0.05), None]


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    dst_start = date_literal(date(2023, 3, 12))
    assert evaluate(spark, at_hour(dst_start, "x"), "int", [2]) == [
        datetime(2023, 3, 12, 2)
    ]
    assert evaluate(spark, week_start(dst_start)) == [date(2023, 3, 6)]


def test_negative_intervals_are_rounded_down(spark):
    assert evaluate(spark, interval_to_seconds(F.expr("INTERVAL '-0.5' SECOND"))) == [
        -1
    ]
