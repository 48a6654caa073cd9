"""Fuzzy line-level deduplication across a corpus, using only built-in Spark functions.

1. Normalise each line to its lower-case words. Identical lines collapse into a single node.
2. Bucket nodes by the pigeonhole blocks of their words' SimHash (Manku et al., 2007), and pair
   each bucket member with the bucket's centre.
3. Generate more candidate pairs from sorted excerpts, since lines with edits in many words have
   distant SimHashes. When more than two excerpts are similar, their lines also form a bucket.
4. Verify candidate pairs by edit similarity. This connects nearly all duplicates.
5. Compare all bucket members that are still in different components, so no edge within a bucket
   is missed.
6. Keep the first occurrence in each connected component.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from poolflow.errors import InvalidInputError
from poolflow.llm.bucket_links import find_missing_links
from poolflow.llm.components import Components
from poolflow.llm.documents import Annotated, doc_key, deduplicate_documents
from poolflow.llm.excerpts import search_by_excerpts, with_anchors
from poolflow.llm.lookup import Lookup
from poolflow.llm.pigeonholes import assign_candidate_buckets
from poolflow.llm.simhash import (
    build_character_histogram,
    is_within_edits,
    is_within_edits_if_unlikely,
    edit_distance_lower_bound,
    with_simhash,
    bind_once,
)
from poolflow.operators.joins import skew_aware_join
from poolflow.session import with_default
from poolflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    with_own_scratch,
)

# Letters, marks and digits, plus the underscores and invisible characters that may join them.
WORD_PATTERN = r"\p{javaUnicodeIdentifierPart}+"
# Applied for the duration of the search, unless the user has already configured them.
SEARCH_SPARK_CONF = {
    # ICU's lower-casing is slower than the JVM's, and takes each executor ten seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Each step is materialized, so its shuffle files can be deleted without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM never JIT-compiles methods above this size, so have Spark split such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and candidate generation settings for line deduplication.

    A candidate pair matches if its edit similarity is at least `percent`. Edit similarity is one
    minus the Levenshtein distance divided by the length of the longer normalised line.
    Lines share a bucket if their SimHashes differ in at most `distance` of their `blocks`. More
    blocks give longer keys and smaller buckets, which suits a larger corpus. More `excerpts` per
    line improve recall for pairs with dense edits, at a proportional cost.
    """

    percent: int = 80
    distance: int = 3
    blocks: int = 6
    excerpts: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 <= self.distance < self.blocks):
            raise InvalidInputError(
                f"percent must be 1 to 100 and distance below blocks: {self}"
            )
        if self.excerpts < 1:
            raise InvalidInputError(f"need at least one excerpt: {self}")

    def allowed_edits(self, length: Column, other_length: Column) -> Column:
        """Return the maximum edit distance at which two lines of these lengths match."""
        return floor(
            greatest(length, other_length).cast("long") * (100 - self.percent) / 100
        )

    def are_similar(
        self, wording: Column, other: Column, is_likely: bool = True
    ) -> Column:
        """Check whether two normalised lines meet the edit similarity threshold."""
        max_edits = self.allowed_edits(F.length(wording), F.length(other))
        is_within = is_within_edits if is_likely else is_within_edits_if_unlikely
        return bind_once(max_edits, lambda edits: is_within(wording, other, edits))


def _split_lines() -> Column:
    return split(col("text").cast("string"), "\n")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one `node` per normalised `wording`, with its `first` occurrence and a hash `rank`."""
    normalised = concat_ws(" ", regexp_extract_all(lower("line"), lit(WORD_PATTERN), 0))
    return (
        docs.select(doc_key(), "text")
        .select("doc_key", posexplode(_split_lines()).alias("number", "line"))
        .filter(col("line").rlike(WORD_PATTERN))
        .groupBy(normalised.alias("wording"))
        .agg(F.min(struct("doc_key", "number")).alias("first"))
        .withColumns(
            {"node": monotonically_increasing_id(), "rank": xxhash64("wording")}
        )
    )


def _simhash_buckets(nodes: DataFrame, rule: LineSimilarityConfig) -> DataFrame:
    """Pair each non-centre `node` of every shared `bucket` with the bucket's centre, `other`."""
    tokenized = nodes.withColumn("words", split("wording", " "))
    hashes = materialize(with_simhash(tokenized, ["node", "rank"], "words"))
    members = assign_candidate_buckets(hashes, rule.blocks, rule.distance)
    centres = members.groupBy("bucket").agg(min_by("node", "rank").alias("other"))
    return materialize(
        skew_aware_join(members, centres, ["bucket"]).filter("node != other")
    )


def _links(pairs: DataFrame, nodes: DataFrame, rule: LineSimilarityConfig) -> DataFrame:
    """Return distinct similar pairs as edges from the larger `source` to the smaller `target`."""
    edge_cols = greatest("node", "other").alias("source"), least("node", "other").alias(
        "target"
    )
    pairs = materialize(pairs.filter("node != other").select(*edge_cols).distinct())
    candidate_ids = pairs.select(explode(array("source", "target")).alias("node"))
    candidates = Lookup.write(candidate_ids.distinct(), row_bytes=8).join(
        nodes, "node", "left_semi"
    )
    line_texts = materialize(candidates.select("node", "wording"))
    for endpoint in ("source", "target"):
        pairs = skew_aware_join(
            pairs, line_texts.toDF(endpoint, f"{endpoint}_wording"), [endpoint]
        )
    return pairs.filter(rule.are_similar(col("source_wording"), col("target_wording")))


def _line_profile(wording: Column) -> Column:
    histogram = build_character_histogram(wording).alias("counts")
    return struct(
        wording.alias("wording"), F.length(wording).alias("length"), histogram
    )


def _are_similar_with_prefilter(
    one: Column, other: Column, rule: LineSimilarityConfig
) -> Column:
    """Apply `are_similar` to two `_line_profile` structs.

    Cheap length and character histogram checks run first, since they reject many pairs.
    """
    max_edits = rule.allowed_edits(one["length"], other["length"])
    length_diff = F.abs(one["length"] - other["length"])
    return (
        when(length_diff > max_edits, False)
        .when(
            edit_distance_lower_bound(one["counts"], other["counts"], length_diff)
            > max_edits,
            False,
        )
        .otherwise(rule.are_similar(one["wording"], other["wording"], is_likely=False))
    )


def _get_retained_lines(docs: DataFrame, rule: LineSimilarityConfig) -> DataFrame:
    """Return, per document, the `numbers` of the lines that occur first in their component."""
    nodes, metrics = materialize_with_metrics(
        with_anchors(_distinct_lines(docs), rule.excerpts),
        anchors=F.sum(size("anchors")),
    )
    excerpt_pairs, run_members = search_by_excerpts(
        nodes, metrics["anchors"] or 0, rule.percent
    )
    simhash_pairs = _simhash_buckets(nodes, rule)
    edges = _links(
        simhash_pairs.select("node", "other").union(excerpt_pairs), nodes, rule
    )
    components = Components().joined_by(edges)
    # Centres are excluded because they have already been compared with all their bucket members.
    members = simhash_pairs.select("bucket", "node").union(run_members).distinct()
    members = materialize(components.label(members))
    are_similar = partial(_are_similar_with_prefilter, rule=rule)
    components = components.joined_by(
        find_missing_links(members, nodes, are_similar, _line_profile)
    )
    labelled = components.label(nodes.select("node", "first"))

    # Most nodes are singletons, so aggregate only the non-root nodes and join them to their root.
    is_root = col("node") == col("component")
    non_root_min = (
        labelled.filter(~is_root)
        .groupBy("component")
        .agg(F.min("first").alias("rival"))
    )
    roots = Lookup.write(non_root_min, row_bytes=72).join(
        labelled.filter(is_root), "component", "left"
    )
    first_lines = roots.select(least("first", "rival").alias("first"))
    return first_lines.groupBy("first.doc_key").agg(
        collect_list("first.number").alias("numbers")
    )


def _remove_duplicate_lines(docs: DataFrame, rule: LineSimilarityConfig) -> Annotated:
    docs = deduplicate_documents(docs)
    with ExitStack() as stack:
        for setting in SEARCH_SPARK_CONF.items():
            stack.enter_context(with_default(docs.sparkSession, *setting))
        retained = stack.enter_context(
            with_own_scratch(partial(_get_retained_lines, docs, rule))
        )
        with_retained = Annotated.by_lookup(
            docs, Lookup.write(retained, 96 + 4 * size("numbers"))
        )
    retained_indices = coalesce(with_retained["numbers"], array())

    def build_result(lines: Column) -> Column:
        wordless_indices = transform(
            lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i)
        )
        output_indices = sort_array(
            concat(retained_indices, array_compact(wordless_indices))
        )
        text = array_join(transform(output_indices, lambda i: get(lines, i)), "\n")
        removed_indices = array_except(transform(lines, lambda _, i: i), output_indices)
        may_change = array_size(retained_indices) < array_size(lines)
        return struct(
            when(may_change, text).otherwise(col("text")).alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            when(may_change, removed_indices).otherwise(array()).alias("removed_lines"),
        )

    annotated = Annotated.by_expression(
        with_retained.rows, bind_once(_split_lines(), build_result)
    )
    return Annotated(annotated.rows.drop(with_retained.name), annotated.name)


def duplicate_line_report(
    docs: DataFrame, rule: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its deduplicated `text`, `n_lines` and `removed_lines` indices.

    Lines are split on line feeds, indexed from 0 and may be of any length. Each connected component
    keeps its earliest line in the document with the smallest id. Null ids sort last, and different
    texts with the same id are ordered by hash. Lines without words are always kept, so an empty
    text stays empty. A null text stays null and has no lines. Rows with the same id and text count
    as one document.
    """
    return _remove_duplicate_lines(docs.select("doc_id", "text"), rule).report()


def drop_duplicate_lines(
    docs: DataFrame, rule: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove lines as in `duplicate_line_report`, and drop documents that lose all their words."""
    annotated = _remove_duplicate_lines(docs, rule)
    is_unchanged = size(annotated["removed_lines"]) == 0
    return annotated.keep(
        is_unchanged | annotated["text"].rlike(WORD_PATTERN), text=annotated["text"]
    )
