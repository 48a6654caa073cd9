"""Candidate line pairs and buckets from sorted excerpts, using only built-in Spark functions.

Edits spread across a line change most of its words, and therefore its SimHash, but leave some
substrings intact. Excerpts are therefore extracted from each line at a fixed number of anchors,
chosen by content as in MinHash. After sorting all excerpts, two that start with the same intact
substring become neighbours, provided that substring is rare in the corpus. The effective blocking
key thus grows automatically where many lines share a template.

A neighbour becomes a candidate only if the rest of its excerpt is also similar and it occurs at
about the same position in its line, which leaves very few false positives to compare in full (seed
and extend). Among many similar excerpts, the true match may not be a neighbour. Excerpts that are
equal or candidates of each other are therefore chained into runs of any length, and the lines of a
run form a bucket to be compared in full. Lengths and positions are in bytes here, and lines are
treated as circular, so excerpts wrap around the end.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    crc32,
    decode,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from poolflow.llm.simhash import is_within_distance, bind_once
from poolflow.session import get_shuffle_partitions
from poolflow.sources.scratch import materialize

ANCHOR_BYTES, EXCERPT_BYTES = 4, 48
NEIGHBOURS = 3
# Edits are unevenly distributed, so an excerpt may have this multiple of its line's edit rate.
LENGTH_SLACK_FACTOR = 1.25
# Prefilter: two excerpts are compared only if they share a piece beyond the prefix sorting matched.
PIECE_BYTES = 4
PIECE_PLACES = range(21, EXCERPT_BYTES, 4)
# A common prefix of one of these lengths is stripped before computing the edit distance.
SHARED_BYTES = range(ANCHOR_BYTES, EXCERPT_BYTES, 8)

# Excerpts are range-partitioned into cells by the shortest prefix that gives a small enough cell.
PREFIX_BYTES = range(ANCHOR_BYTES, EXCERPT_BYTES + 1, 4)
CELL_ROWS, SAMPLED_ROWS_PER_CELL = 2**17, 64
# Cells are sorted in a few batches (waves), so that the excerpts are never all on disk at once.
WAVE_ROWS, MAX_WAVES = 2**21, 8


def _circular_line() -> Column:
    line = col("wording").cast("binary")
    return concat(line, lit(b"\n"), substring(line, 1, EXCERPT_BYTES))


def with_anchors(lines: DataFrame, count: int) -> DataFrame:
    """Add `anchors`: the `count` positions in each `wording` with the smallest n-gram hashes."""
    size = octet_length("wording")
    positions = sequence(lit(1), size + 1)
    threshold = floor(2**33 * count / size)

    def select_anchors(circular_line: Column) -> Column:
        def ngram_hash(pos: Column) -> Column:
            return crc32(substring(circular_line, pos, ANCHOR_BYTES))

        # Rank only the positions that hash below the threshold, unless there are too few of them.
        filtered = bind_once(
            threshold,
            lambda limit: F.filter(positions, lambda pos: ngram_hash(pos) < limit),
        )
        candidates = bind_once(
            filtered, lambda arr: when(F.size(arr) < count, positions).otherwise(arr)
        )
        sort_keys = transform(
            candidates, lambda pos: shiftleft(ngram_hash(pos), 31) + pos
        )
        return transform(
            F.slice(sort_array(sort_keys), 1, count), lambda key: key % 2**31
        )

    # Bind the circular line once; reading it from the row would copy it for every n-gram.
    return lines.withColumn(
        "anchors", bind_once(_circular_line(), select_anchors).cast("array<int>")
    )


def _extract_excerpts(lines: DataFrame, percent: int) -> DataFrame:
    """Emit each line's excerpts for every length `scale` that a similar, longer line can have."""
    length = F.length("wording").cast("long")
    size = octet_length("wording")
    scales = (
        floor(log2(bound) / 2) for bound in (length, floor(length * 100 / percent))
    )
    excerpt = substring(
        "ring", col("place"), least(col("size") + 1, lit(EXCERPT_BYTES))
    )
    # `scales` is never empty. A plain `explode` would recompute the line length to check that.
    return (
        lines.withColumns(
            {"size": size, "ring": _circular_line(), "scales": sequence(*scales)}
        )
        .withColumn("scale", explode_outer("scales"))
        .withColumn("place", explode("anchors"))
        .withColumn(
            "start", xxhash64("scale", substring("ring", col("place"), ANCHOR_BYTES))
        )
        .select(
            "node", "rank", "size", "scale", "place", "start", excerpt.alias("excerpt")
        )
    )


def _range_partition_id(lines: DataFrame, percent: int, cell_rows: int) -> Column:
    """Return an excerpt's cell id. As in any distributed sort, sampling only sets the boundaries.

    Identical excerpts that would overflow one cell are salted across several, with negative ids.
    """
    prefixes = [
        f"xxhash64(scale, {size}, substring(excerpt, 1, {size}))"
        for size in PREFIX_BYTES
    ]
    sample = lines.filter(
        pmod("rank", math.ceil(cell_rows / SAMPLED_ROWS_PER_CELL)) == 0
    )
    keys = _extract_excerpts(sample, percent).selectExpr(
        f"posexplode(array({', '.join(prefixes)}))"
    )
    # Each prefix length has at most as many hot keys as there are full cells.
    hot_keys = (
        keys.groupBy("pos", "col").count().filter(col("count") > SAMPLED_ROWS_PER_CELL)
    )
    levels = sorted(
        hot_keys.groupBy("pos").agg(collect_list("col"), F.max("count")).collect()
    )

    unsalted_ids = [f"shiftrightunsigned({prefix}, 1)" for prefix in prefixes]
    if len(levels) < len(prefixes):
        cell_expr = unsalted_ids[len(levels)]
    else:
        num_salts = math.ceil(levels[-1][2] / SAMPLED_ROWS_PER_CELL)
        cell_expr = f"~shiftrightunsigned(xxhash64({prefixes[-1]}, pmod(xxhash64(rank), {num_salts})), 1)"
    for level, hashes, _ in reversed(levels):
        in_list = ", ".join(f"{prefix_hash}L" for prefix_hash in hashes)
        cell_expr = (
            f"if({prefixes[level]} IN ({in_list}), {cell_expr}, {unsalted_ids[level]})"
        )
    return expr(cell_expr)


def _have_common_piece(left: Column, right: Column) -> Column:
    def matches_near(position: int) -> Column:
        search_window = substring(right, position - PIECE_BYTES, 3 * PIECE_BYTES)
        return contains(search_window, substring(left, position, PIECE_BYTES))

    return reduce(or_, map(matches_near, PIECE_PLACES), F.length(left) < EXCERPT_BYTES)


def _strip_common_prefix(left: Column, right: Column) -> Column:
    """Strip a common prefix, which costs no edits, and decode both as one character per byte."""
    suffix_start = lit(1)
    for size in SHARED_BYTES:
        is_shared = substring(left, 1, size) == substring(right, 1, size)
        suffix_start = when(is_shared, size + 1).otherwise(suffix_start)
    return array(
        *(
            decode(substr(excerpt, suffix_start), "ISO-8859-1")
            for excerpt in (left, right)
        )
    )


def _find_neighbours(excerpts: DataFrame, percent: int) -> DataFrame:
    """Pair each excerpt's `node` with every `other` just before it that is similar or equal.

    `is_similar` is false for pairs that are only chained as equal. `earlier` and `later` are the
    row numbers of the two excerpts within their cell.
    """
    # Strings also sort bytewise, but can be compared without being copied out of their rows.
    excerpts = excerpts.withColumn("excerpt", col("excerpt").cast("string"))
    window = Window.partitionBy("cell").orderBy("excerpt", "size", "rank", "place")
    fields = ("node", "size", "place", "excerpt")
    edit_rate = LENGTH_SLACK_FACTOR * (100 - percent) / 100
    node, size, position, excerpt = map(col, fields)

    def build_comparison(lag: int) -> tuple[Column, Column]:
        """Return the prefilter for the neighbour `lag` rows back, and the struct to verify it."""
        other, other_size, other_position, other_excerpt = (
            col(f"{f}{lag}") for f in fields
        )
        max_size = greatest(size, other_size)
        shift = position - other_position
        offset = F.abs(shift) + F.abs(size - other_size - shift)
        is_aligned = (node != other) & (offset <= edit_rate * max_size)
        binary_pair = excerpt.cast("binary"), other_excerpt.cast("binary")
        # Equal excerpts sort together, so it is enough to chain each to the previous one.
        is_equal = (col("cell") < 0) | (excerpt == other_excerpt)
        is_candidate = is_aligned & ~is_equal & _have_common_piece(*binary_pair)
        comparison = struct(
            coalesce(other, node).alias("other"),
            coalesce(is_aligned, lit(False)).alias("is_similar"),
            when(~is_equal, _strip_common_prefix(*binary_pair)).alias("rests"),
            ceil(edit_rate * least(max_size, lit(EXCERPT_BYTES))).alias("edits"),
        )
        return (is_equal | is_candidate if lag == 1 else is_candidate), comparison

    lags = range(1, NEIGHBOURS + 1)
    lag_cols = {f"{f}{lag}": F.lag(f, lag).over(window) for f in fields for lag in lags}
    with_lags = excerpts.withColumns({**lag_cols, "later": row_number().over(window)})
    # Filter first: a generator this large is interpreted, while a filter is compiled and few
    # excerpts pass it.
    comparisons = list(map(build_comparison, lags))
    paired = with_lags.filter(reduce(or_, (condition for condition, _ in comparisons)))
    paired = paired.withColumn("all", array([when(*branch) for branch in comparisons]))
    candidates = paired.select(
        "*", posexplode_outer("all").alias("between", "met")
    ).dropna(subset="met")

    suffixes = col("met.rests")
    earlier = (col("later") - col("between") - 1).alias("earlier")
    is_close = is_within_distance(suffixes[0], suffixes[1], col("met.edits"))
    matches = candidates.filter(suffixes.isNull() | is_close)
    return matches.select(
        "cell", "excerpt", "node", "met.other", earlier, "later", "met.is_similar"
    )


def _group_into_runs(neighbours: DataFrame) -> DataFrame:
    """Assign each neighbour pair the `bucket` of its run, or null for an isolated pair.

    A run continues while the pairs' row ranges overlap or touch. Its id is the hash of an excerpt,
    so the parts of a salted cell merge back into one bucket. `is_proposed` marks the pairs to
    compare immediately.
    """
    window = Window.partitionBy("cell").orderBy("earlier", "later")
    prev_end = F.max("later").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = neighbours.withColumn(
        "opens", coalesce(col("earlier") > prev_end, lit(True))
    )

    start_hash = last(when(col("opens"), xxhash64("excerpt")), ignorenulls=True)
    run_id = start_hash.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_isolated = (
        col("opens") & lead("opens", 1, True).over(window) & (col("cell") >= 0)
    )
    runs = flagged.withColumn("bucket", when(~is_isolated, run_id))
    is_isolated_or_adjacent = col("bucket").isNull() | (
        col("later") - col("earlier") == 1
    )
    is_proposed = (col("is_similar") & is_isolated_or_adjacent).alias("is_proposed")
    return runs.select("node", "other", "bucket", is_proposed)


def search_by_excerpts(
    lines: DataFrame, anchor_count: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and bucket members for lines that may reach `percent` edit similarity.

    Pairs have columns `node` and `other`, and members have `bucket` and `node`. Both may contain
    duplicates. `lines` must be materialized and have `node`, `wording`, its hash as `rank`, and the
    `anchors` added by `with_anchors`. `anchor_count` is the total number of anchors.
    """
    num_tasks = MAX_WAVES * get_shuffle_partitions(lines.sparkSession)
    cell_id = _range_partition_id(
        lines, percent, max(CELL_ROWS, anchor_count // num_tasks)
    )
    excerpts = _extract_excerpts(lines, percent).withColumn("cell", cell_id)
    num_waves = min(1 + anchor_count // WAVE_ROWS, MAX_WAVES)
    waves = (
        excerpts.filter(pmod("start", num_waves) == wave_id)
        for wave_id in range(num_waves)
    )
    runs = (
        materialize(_group_into_runs(_find_neighbours(wave, percent))) for wave in waves
    )
    pairs = reduce(DataFrame.union, runs)
    endpoints = explode(array("node", "other")).alias("node")
    members = pairs.dropna(subset="bucket").select("bucket", endpoints)
    return pairs.filter("is_proposed").select("node", "other"), members
