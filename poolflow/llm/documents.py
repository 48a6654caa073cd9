"""Document keys and helpers for annotating documents without changing their existing columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from poolflow.llm.lookup import Lookup
from poolflow.operators.joins import get_unused_column_name

MAX_ID = 2**63 - 1
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `conversations`, `benchmark` or `labels` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def doc_key() -> Column:
    """Build a key that distinguishes documents with duplicate IDs. It sorts by ID, nulls last."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(sort_id.alias("id"), xxhash64("doc_id", "text").alias("hash")).alias(
        "doc_key"
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, shuffling text only for rows with duplicate IDs."""
    key_col = get_unused_column_name(docs)
    keyed = docs.withColumn(key_col, xxhash64("doc_id"))
    duplicates = Lookup.write(
        keyed.groupBy(key_col).count().filter("count > 1").select(key_col)
    )
    if not duplicates.row_count:
        return docs
    deduplicated = duplicates.join(keyed, key_col, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        duplicates.join(keyed, key_col, "left_anti")
        .unionByName(deduplicated)
        .drop(key_col)
    )


@dataclass(frozen=True)
class Annotated:
    """Documents with an extra struct column of annotations, under a non-conflicting `name`."""

    rows: DataFrame
    name: str

    @classmethod
    def by_expression(cls, docs: DataFrame, annotations: Column) -> "Annotated":
        """Annotate each row by evaluating a column expression."""
        name = get_unused_column_name(docs)
        # Filters cannot be pushed down through a generator, so the expression is evaluated once.
        return cls(docs.withColumn(name, explode(array(annotations))), name)

    @classmethod
    def by_lookup(cls, docs: DataFrame, annotations: Lookup) -> "Annotated":
        """Left join annotations on `doc_key`. They are null for unmatched documents."""
        name = get_unused_column_name(docs)
        lookup_df = annotations.rows.select(struct("*").alias(name))
        lookup_df = broadcast(lookup_df) if annotations.is_small else lookup_df
        return cls(
            docs.join(lookup_df, doc_key() == col(name)["doc_key"], "left"), name
        )

    def __getitem__(self, field: str) -> Column:
        return col(self.name)[field]

    def report(self) -> DataFrame:
        """Return `doc_id` and the annotation fields as top-level columns."""
        return self.rows.select("doc_id", f"{self.name}.*")

    def keep(self, condition: Column, text: Column | None = None) -> DataFrame:
        """Filter by `condition`, optionally replace `text`, and drop the annotation column."""
        filtered = self.rows.filter(condition)
        return (filtered if text is None else filtered.withColumn("text", text)).drop(
            self.name
        )
