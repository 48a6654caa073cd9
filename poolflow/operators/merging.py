"""Key-based upserts and diffs with row-level change tracking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack, struct, when


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert `source` into `target`, adding an `action` per key: 'inserted', 'updated' or 'kept'.

    Both sides must have the target's columns and unique keys. For matched keys, `update_columns`
    take the source value, even if it is null, and all other columns keep the target value.
    """
    value_columns = [column for column in target.columns if column not in keys]
    old, new = col("_old"), col("_new")

    def merge_column(column: str) -> Column:
        preferred, fallback = (new, old) if column in update_columns else (old, new)
        return (
            when(preferred.isNull(), fallback[column])
            .otherwise(preferred[column])
            .alias(column)
        )

    action = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return (
        target.select(*keys, struct(*value_columns).alias("_old"))
        .join(
            source.select(*keys, struct(*value_columns).alias("_new")),
            list(keys),
            "full",
        )
        .select(*keys, *map(merge_column, value_columns), action.alias("action"))
    )


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the changes in `value_columns` between two tables with unique, non-null keys.

    A key present on only one side yields one row whose `change` is 'insert' or 'delete'. A key
    with changed values yields two rows, 'before' and 'after'. The comparison is null-safe, and
    unchanged keys are omitted.
    """
    old, new = col("_old"), col("_new")
    old_change_type = when(new.isNull(), "delete").otherwise("before")
    new_change_type = when(old.isNull(), "insert").otherwise("after")
    return (
        before.select(*keys, struct(*value_columns).alias("_old"))
        .join(
            after.select(*keys, struct(*value_columns).alias("_new")),
            list(keys),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *keys,
            stack(lit(2), old_change_type, old, new_change_type, new).alias(
                "change", "_values"
            )
        )
        .dropna(subset="_values")
        .select(*keys, "change", "_values.*")
    )
