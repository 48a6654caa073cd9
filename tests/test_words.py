"""Test 256-bit arithmetic against Python's arbitrary-precision integers."""

from random import Random

import pytest
from pyspark.sql.functions import col

from poolflow.functions import words
from poolflow.sources.tables import create_local_df
from tests.comparison import collect_rows
from tests.made_up import word

RNG = Random(1)
BOUNDARY_VALUES = [
    2**bits + offset
    for bits in (0, 4, 23, 24, 63, 64, 127, 128, 254)
    for offset in (-1, 0, 1)
]
UNSIGNED_VALUES = [*BOUNDARY_VALUES, *(RNG.getrandbits(bits) for bits in range(1, 256))]
SIGNED_VALUES = [
    *UNSIGNED_VALUES,
    *(-value for value in UNSIGNED_VALUES),
    2**255 - 1,
    -(2**255),
]


def create_text_df(spark, values):
    return create_local_df(spark, zip(values), "text string")


@pytest.mark.parametrize("spell", [str.lower, str.upper])
def test_words_decode_exactly(spark, spell):
    text_col = col("text")
    decoded_df = create_text_df(
        spark, [spell(word(value)) for value in SIGNED_VALUES]
    ).select(
        words.to_decimal_text(words.signed(text_col)).alias("signed"),
        words.to_decimal_text(words.unsigned(text_col)).alias("unsigned"),
        words.to_double(words.signed(text_col)).alias("double"),
        words.to_int24(text_col).alias("tick"),
    )
    assert collect_rows(decoded_df) == [
        (str(value), str(value % 2**256), float(value), (value + 2**23) % 2**24 - 2**23)
        for value in SIGNED_VALUES
    ]


@pytest.mark.parametrize(
    "values", [SIGNED_VALUES, [0], [-(2**255)] * 1000, [2**24 - 1, 1]]
)
def test_absolute_sums_are_exact_beyond_256_bits(spark, values):
    total_col = words.absolute_sum(words.signed(col("text"))).alias("total")
    total_df = create_text_df(spark, map(word, values)).agg(total_col)
    (total_text,) = total_df.select(words.to_decimal_text(col("total"))).first()
    assert total_text == str(sum(map(abs, values)))


def test_is_word_aligned_accepts_only_complete_hex_words(spark):
    valid = ["0x", "0x" + "aF" * 32, "0X" + "0" * 64 * 1000]
    # Synthetic, deliberately malformed payloads.
    invalid = [
        "",
        "0",
        "0x0",
        "1x" + "0" * 64,
        "0x" + "0" * 63 + "\n",
        "0x" + "0" * 62 + "é",
    ]
    invalid += ["0x" + "٠" * 32, "0x-" + "0" * 63, "0x " + "0" * 63, None]
    aligned_df = create_text_df(spark, valid + invalid).filter(
        words.is_word_aligned(col("text"))
    )
    assert [text for (text,) in collect_rows(aligned_df)] == valid


def test_decimal_strings_sort_numerically(spark):
    numbers = [str(10**45 + 1), str(10**45), "0100", "99", "9", "0"]
    sorted_df = create_text_df(spark, sorted(numbers)).orderBy(
        words.descending_sort_key(col("text"))
    )
    assert [text for (text,) in collect_rows(sorted_df)] == numbers
