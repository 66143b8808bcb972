"""Tests for the binary, time, text and array column expressions."""

import struct
from collections import Counter
from datetime import UTC, date, datetime
from math import inf, nan

import numpy as np
from pyspark.sql import functions as F

from moodline.functions.arrays import value_counts
from moodline.functions.binary import (
    bytes_to_float,
    bytes_to_long,
    float_to_bytes,
    long_to_bytes,
)
from moodline.functions.clock import period_start, utc_day, utc_hour
from moodline.functions.text import ascii_lower
from tests.compare import assert_same_rows
from tests.rows import create_df


def test_longs_are_big_endian_twos_complement(spark):
    numbers = [0, 1, -1, 255, 2**53 + 1, 2**63 - 1, -(2**63)]
    df = create_df(spark, "n bigint", [(n,) for n in numbers])
    encoded_col = long_to_bytes(df.n)
    expected = [(struct.pack(">q", n), n) for n in numbers]
    assert_same_rows(df.select(encoded_col, bytes_to_long(encoded_col)), expected)


def test_floats_are_big_endian_single_precision(spark):
    ratios = [
        hits / token_count
        for token_count in range(1, 60)
        for hits in range(token_count + 1)
    ]
    powers = [np.float32(2.0**exponent) for exponent in range(-149, 128)]
    adjacent_floats = [
        np.nextafter(power, np.float32(direction))
        for power in powers
        for direction in (0, inf)
    ]
    numbers = [
        float(np.float32(x))
        for x in (*ratios, *powers, *adjacent_floats, -0.75, inf, -inf, nan)
    ]
    df = create_df(spark, "x float", [(x,) for x in numbers])
    encoded_df = df.select("x", float_to_bytes(df.x).alias("data"))

    assert_same_rows(
        encoded_df.select("data"), [(struct.pack(">f", x),) for x in numbers]
    )
    assert encoded_df.filter(bytes_to_float(encoded_df.data) != encoded_df.x).isEmpty()


def test_periods_are_utc_and_round_down_before_epoch(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=UTC)

    timestamps = [
        utc(2024, 3, 17, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 1),
    ]
    df = create_df(spark, "t timestamp", [(timestamp,) for timestamp in timestamps])
    expected = [
        (date(2024, 3, 17), utc(2024, 3, 17, 23), utc(2024, 3, 17, 23, 59, 58)),
        (date(1969, 12, 31), utc(1969, 12, 31, 23), utc(1969, 12, 31, 23, 59, 58)),
    ]
    assert_same_rows(
        df.select(utc_day("t"), utc_hour("t"), period_start("t", 2)), expected
    )


def test_only_ascii_letters_are_lowercased(spark):
    df = create_df(spark, "s string", [("AbC_1",), ("ÉAİK",), (None,)])
    assert_same_rows(df.select(ascii_lower(df.s)), [("abc_1",), ("ÉaİK",), (None,)])


def test_value_counts_per_row(spark):
    arrays = [[], ["a"], ["b", "", "a", "b", "", "b"]]
    df = create_df(spark, "n int, items array<string>", enumerate(arrays))
    counts_df = df.select("n", F.inline(value_counts(F.col("items"), "item", "times")))
    expected = [
        (n, *pair) for n, items in enumerate(arrays) for pair in Counter(items).items()
    ]
    assert_same_rows(counts_df, expected)
