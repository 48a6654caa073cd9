"""Bounded, deterministic sampling of labelled documents for classifier training."""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from poolflow.errors import InvalidInputError
from poolflow.llm.documents import text_or_empty
from poolflow.sources.scratch import materialize
from poolflow.sources.tables import create_local_df

MAX_LABELS = 1000
# The first sampling pass is approximate, which avoids a sort, so it oversamples by this factor.
OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class SampleSize:
    """Sample limits: at most `rows_per_label` documents per label and about `text_bytes` in total.

    To fit the byte budget, all labels are downsampled equally, but each keeps at least one document.
    """

    rows_per_label: int
    text_bytes: int


class Sample(NamedTuple):
    """A stratified sample. `rows` has `label`, the full `text` and a random per-label `rank`.

    `totals` maps each label to its row count before sampling.
    """

    rows: DataFrame
    totals: dict


def draw_stratified_sample(
    labels: DataFrame, docs: DataFrame, size: SampleSize
) -> Sample:
    """Sample from `labels`, which has `doc_id` and `label`, and read only the sampled texts.

    Rows with a null label or id are ignored, as are null and empty texts. If several texts share
    an id, the lexicographically greatest is used.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    totals = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(totals) > MAX_LABELS:
        raise InvalidInputError(f"there are more than {MAX_LABELS} different labels")

    target_rows = OVERSAMPLING_FACTOR * size.rows_per_label + 32
    schema = f"{labels.select('label').schema.toDDL()}, rate double"
    rates_df = create_local_df(
        docs.sparkSession, [(k, target_rows / n) for k, n in totals.items()], schema
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = labels.join(broadcast(rates_df), "label").filter(
        uniform_hash <= col("rate")
    )
    # Safe to collect: the rates keep about `target_rows` per label, regardless of corpus size.
    ranks, sampled_rows = Counter(), []
    for _, doc_id, label in sorted(
        candidates_df.select(uniform_hash, "doc_id", "label").collect()
    ):
        ranks[label] += 1
        if ranks[label] <= size.rows_per_label:
            sampled_rows.append((doc_id, label, ranks[label]))
    sampled_ids_df = create_local_df(
        docs.sparkSession, sampled_rows, f"{labels.schema.toDDL()}, rank int"
    )

    texts_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids_df), "doc_id")
        .filter("text != ''")
    )
    sample_df = materialize(
        texts_df.groupBy("label", "rank").agg(F.max(text_or_empty()).alias("text"))
    )
    bytes_by_rank = sorted(
        sample_df.groupBy("rank").agg(F.sum(octet_length("text"))).collect()
    )
    ranks_in_budget = sum(
        total <= size.text_bytes for total in accumulate(n for _, n in bytes_by_rank)
    )
    max_rank = (
        bytes_by_rank[max(ranks_in_budget - 1, 0)]["rank"] if bytes_by_rank else 0
    )
    return Sample(sample_df.filter(col("rank") <= max_rank), totals)
