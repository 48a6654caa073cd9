"""Tests for label bin boundaries and other small column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col

from poolflow.chain import ChainHead
from poolflow.days import days_between, days_of_month
from poolflow.errors import InvalidInputError
from poolflow.functions import dates, labels, numbers, text
from poolflow.sources.tables import create_local_df
from tests.comparison import collect_rows


def apply_column_function(spark, column_fn, values, data_type="string") -> dict:
    result_df = create_local_df(spark, zip(values), f"value {data_type}").select(
        column_fn(col("value"))
    )
    return {
        value: result
        for value, (result,) in zip(values, collect_rows(result_df), strict=True)
    }


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (
            labels.EXPORT_ACTIVITY_BINS,
            {0: "low", 4: "low", 5: "medium", 19: "medium", 20: "high"},
        ),
        (
            labels.EXPORT_MATURITY_BINS,
            {6: "new", 7: "young", 30: "mature", 90: "established"},
        ),
        (
            labels.STABLECOIN_ACTIVITY_BINS,
            {0: None, 1: "very_low", 5: "low", 20: "medium", 21: "high"},
        ),
        (
            labels.STABLECOIN_MATURITY_BINS,
            {0: "new", 7: "new", 30: "young", 91: "established"},
        ),
        (labels.MODELLING_MATURITY_BINS, {0: None, 1: "new", 8: "young", 90: "mature"}),
    ],
)
def test_bin_labels_at_boundaries(spark, scale, expected):
    assert apply_column_function(spark, scale.label, expected, "int") == expected


def test_extended_vocabulary_classifies_more_pairs(spark):
    expected = {
        "usdc / dai": ("major_usd", "major_usd"),
        "SUSDE/EURT": ("yield_bearing", "yield_bearing"),
        "WETH/EUROC": ("eur_stablecoin", "eur_stablecoin"),
        "GHO/USDC": ("mixed_usd", "mixed_usd"),
        "OUSD/USDC": ("other", "yield_bearing"),
        "RLUSD/USDC": ("other", "mixed_usd"),
        "WETH/USDC": ("other", "other"),
        "USDC/USDT/DAI": ("other", "unknown"),
        None: ("other", "unknown"),
    }

    def classify_with_both_vocabularies(name):
        vocabularies = (labels.BASIC_VOCABULARY, labels.EXTENDED_VOCABULARY)
        return array(
            *(labels.pair_type_by_name(name, vocabulary) for vocabulary in vocabularies)
        )

    actual = apply_column_function(spark, classify_with_both_vocabularies, expected)
    assert {name: tuple(types) for name, types in actual.items()} == expected


def test_only_long_addresses_are_shortened(spark):
    expected = {"0x123456789abc": "0x123456789abc", "0x123456789abcd": "0x1234...abcd"}
    assert apply_column_function(spark, text.short_address, expected) == expected


def test_utc_day_ignores_session_time_zone(spark):
    expected = {
        datetime(2025, 1, 1, 23, 59, 59, 999999, UTC): date(2025, 1, 1),
        datetime(2025, 1, 2, tzinfo=UTC): date(2025, 1, 2),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    assert (
        apply_column_function(spark, dates.utc_day, expected, "timestamp") == expected
    )


def test_fraction_sort_key_exceeds_double_precision(spark):
    large_int = 2**31
    assert large_int / (large_int - 1) == (large_int - 1) / (large_int - 2)
    fractions = [
        (large_int, large_int - 1),
        (large_int - 1, large_int - 2),
        (3, 2),
        (6, 4),
    ]
    sort_keys_df = create_local_df(spark, fractions, "a bigint, b bigint").select(
        numbers.fraction_sort_key(col("a"), col("b"))
    )
    first, second, third, fourth = sort_keys_df.collect()
    assert first < second < third == fourth


def test_estimate_block_rounds_toward_negative_infinity():
    head = ChainHead(1000, datetime(2025, 1, 2, 0, 0, 1, tzinfo=UTC))
    assert head.estimate_block(date(2025, 1, 2)) == 999
    assert head.estimate_block(date(2025, 1, 3)) == 999 + 7200


def test_days_of_month_matches_calendar_length():
    lengths = {"2024-02": 29, "2025-02": 28, "2025-12": 31}
    assert {month: len(days_of_month(month)) for month in lengths} == lengths


@pytest.mark.parametrize(
    "month", ["2025-3", "2025-13", "2025-03-01", "2025-03\n", "٢٠٢٥-03", ""]
)
def test_days_of_month_rejects_invalid_month(month):
    with pytest.raises(InvalidInputError, match="YYYY-MM"):
        days_of_month(month)


def test_days_between_rejects_reversed_range():
    with pytest.raises(InvalidInputError):
        days_between(date(2025, 1, 2), date(2025, 1, 1))
