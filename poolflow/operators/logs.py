"""Validation and decoding of raw event logs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    forall,
    get,
    isnull,
    lit,
    lower,
    size,
    struct,
    substr,
    transform,
    when,
)

from poolflow.chain import BlockRange, ChainConfig
from poolflow.functions import words
from poolflow.functions.dates import utc_day
from poolflow.operators.blocks import with_block_day, with_block_time
from poolflow.operators.joins import Dimension
from poolflow.sources.scratch import materialize

LOG_KEY = ("tx_hash", "log_index")
SWAP_USER_COLUMNS = ("sender", "recipient")
SWAP_INTEGER_COLUMNS = ("amount0", "amount1", "sqrt_price_x96", "liquidity")
SWAP_FIELDS = (*SWAP_USER_COLUMNS, *SWAP_INTEGER_COLUMNS, "tick")
CHAIN_ORDER = ("block_number", "log_index", "tx_hash")


class EventShape(NamedTuple):
    """Minimum number of topics (including the signature) and payload words for an event."""

    topics: int
    words: int


EVENT_SHAPES = {
    "v3_swap": EventShape(topics=3, words=5),
    "v2_swap": EventShape(topics=3, words=4),
    "curve_swap": EventShape(topics=2, words=2),
    "v4_swap": EventShape(topics=3, words=6),
}

# Topic and payload layout of a V3 swap. Large integers are decoded to hex literals.
V3_TOPIC_INDEXES = {"sender": 1, "recipient": 2}
V3_PAYLOAD_FIELDS = {
    "amount0": (0, words.signed),
    "amount1": (1, words.signed),
    "sqrt_price_x96": (2, words.unsigned),
    "liquidity": (3, words.unsigned),
    "tick": (4, words.to_int24),
}


def is_event(config: ChainConfig, event: str) -> Column:
    """Check whether a log's first topic matches the event signature, ignoring case."""
    topic0 = get("topics", 0)
    signature = config.topics[event]
    return (topic0 == signature) | (
        lower(topic0) == signature
    )  # most matches skip lower()


def payload_word(index: int) -> Column:
    """Return the payload word at a zero-based index."""
    return words.word_at(col("payload"), index)


def _has_valid_topics() -> Column:
    return forall("topics", words.is_one_word)


def has_valid_hex_words() -> Column:
    """Check whether a log's topics and payload consist of complete hex words."""
    return words.is_word_aligned(col("payload")) & _has_valid_topics()


def matches_event_shape(config: ChainConfig, event: str) -> Column:
    """Check whether a log has the event's signature and enough topics and payload words."""
    shape = EVENT_SHAPES[event]
    has_min_words = words.has_words(col("payload"), shape.words)
    return (size("topics") >= shape.topics) & has_min_words & is_event(config, event)


def _swap_columns(*fields: str) -> list[Column | str]:
    """Return the swap's identifying columns plus the requested event fields or log columns."""
    columns = [*LOG_KEY, "block_number", lower("address").alias("pool_address")]
    for field in fields:
        if field in V3_TOPIC_INDEXES:
            columns.append(
                words.to_address(get("topics", V3_TOPIC_INDEXES[field])).alias(field)
            )
        elif field in V3_PAYLOAD_FIELDS:
            index, decode = V3_PAYLOAD_FIELDS[field]
            columns.append(decode(payload_word(index)).alias(field))
        else:
            columns.append(field)
    return columns


def get_v3_swap_logs(logs: DataFrame, config: ChainConfig) -> DataFrame:
    """Return the deduplicated identifying columns of all V3 swap logs, even malformed ones."""
    return logs.filter(is_event(config, "v3_swap")).select(_swap_columns()).distinct()


def get_pool_swap_events(
    logs: DataFrame, config: ChainConfig, pool: str, blocks: BlockRange
) -> DataFrame:
    """Return `get_v3_swap_logs` for one pool address (case-insensitive) within a block range."""
    swap_logs = get_v3_swap_logs(logs.filter(blocks.holds()), config)
    return swap_logs.filter(col("pool_address") == pool.lower()).drop("pool_address")


def validate_v3_logs(
    logs: DataFrame, headers: DataFrame, config: ChainConfig
) -> DataFrame:
    """Return deduplicated V3 swap logs with their users, `metric_date` and validation `outcome`.

    The outcome is 'malformed', 'undated' or 'counted'. Invalid logs are retained so that a single
    pass can both aggregate the swaps and count the skipped logs.
    """
    is_well_formed = (
        matches_event_shape(config, "v3_swap") & has_valid_hex_words()
    ).eqNullSafe(True)
    deduplicated = (
        logs.filter(is_event(config, "v3_swap"))
        .select(*_swap_columns(*SWAP_USER_COLUMNS), is_well_formed.alias("well_formed"))
        .distinct()
    )
    failure = when(~col("well_formed"), "malformed").when(
        isnull("block_time"), "undated"
    )
    return with_block_time(deduplicated, headers).withColumns(
        {
            "metric_date": utc_day(col("block_time")),
            "outcome": failure.otherwise("counted"),
        }
    )


def decode_v3(logs: DataFrame, config: ChainConfig, *fields: str) -> DataFrame:
    """Decode well-formed V3 swap logs to identifying columns and `fields`, keeping duplicates."""
    valid_logs = logs.filter(
        matches_event_shape(config, "v3_swap") & has_valid_hex_words()
    )
    return valid_logs.select(_swap_columns(*fields))


def get_v3_swaps(logs: DataFrame, config: ChainConfig, *fields: str) -> DataFrame:
    """Return deduplicated V3 swaps with their identifying columns and the requested fields.

    Duplicates are exact copies, so a hash aggregate removes them, starting on the map side. Spark
    can't prune columns below that aggregate, so callers specify the fields they need.
    """
    return decode_v3(logs, config, *fields).distinct()


def get_dated_v3_swaps(
    logs: DataFrame, headers: DataFrame, config: ChainConfig, *fields: str
) -> DataFrame:
    """Return `get_v3_swaps` for blocks with a header, adding the block date as `metric_date`."""
    return with_block_day(get_v3_swaps(logs, config, *fields), headers)


def get_first_swap_per_transaction(swaps: DataFrame) -> DataFrame:
    """Keep one swap per transaction and pool, choosing the lowest `log_index`."""
    value_columns = [
        column for column in swaps.columns if column not in (*LOG_KEY, "pool_address")
    ]
    first_swap = F.min(struct("log_index", *value_columns)).alias("first")
    return (
        swaps.groupBy("tx_hash", "pool_address")
        .agg(first_swap)
        .select("*", "first.*")
        .drop("first")
    )


def with_decimal_strings(swaps: DataFrame) -> DataFrame:
    """Convert any large-integer swap columns to exact decimal strings."""
    integer_columns = [
        column for column in SWAP_INTEGER_COLUMNS if column in swaps.columns
    ]
    return swaps.withColumns(
        {column: words.to_decimal_text(col(column)) for column in integer_columns}
    )


def get_rejected_v3_logs(
    logs: DataFrame, headers: DataFrame, config: ChainConfig
) -> DataFrame:
    """Return the V3 swap logs that `get_dated_v3_swaps` rejects, with the first failed check.

    The few blocks without a header are found using block numbers only, which keeps payloads out
    of the join with the headers.
    """
    undated_blocks = (
        logs.select("block_number")
        .distinct()
        .join(headers, "block_number", "left_anti")
    )
    undated_blocks = Dimension.measure(
        materialize(undated_blocks.withColumn("undated", lit(True)))
    )
    shape = EVENT_SHAPES["v3_swap"]
    payload = col("payload")
    reason = (
        when((size("topics") < shape.topics) | ~_has_valid_topics(), "bad_topics")
        .when(payload.isNull(), "no_payload")
        .when(~words.is_word_aligned(payload), "bad_payload")
        .when(~words.has_words(payload, shape.words), "short_payload")
        .when(col("undated"), "no_header")
    )
    return (
        undated_blocks.join(
            logs.filter(is_event(config, "v3_swap")), "block_number", "left"
        )
        .select(*_swap_columns(), reason.alias("reason"), "topics", "payload")
        .filter(col("reason").isNotNull())
        .distinct()
    )


def decode_pool_creations(logs: DataFrame, config: ChainConfig) -> DataFrame:
    """Decode the factory's well-formed pool creation logs, keeping duplicates.

    The five fields span the topics after the signature and the payload, so these are first
    concatenated into a single hex string.
    """
    hex_parts = array_append(F.slice("topics", 2, size("topics")), col("payload"))
    hex_digits = array_join(transform(hex_parts, lambda part: substr(part, lit(3))), "")
    fields = concat(lit("0x"), hex_digits)
    is_factory_event = (lower("address") == config.factory) & is_event(
        config, "pool_created"
    )
    return logs.filter(
        is_factory_event & has_valid_hex_words() & words.has_words(fields, 5)
    ).select(
        *CHAIN_ORDER,
        words.to_address(words.word_at(fields, 0)).alias("token0"),
        words.to_address(words.word_at(fields, 1)).alias("token1"),
        words.to_address(words.word_at(fields, 4)).alias("pool_address"),
    )
