"""Imputation and indicator stages that distinguish a missing feature from any value, including 0."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_input_stages(
    train_df: DataFrame, input_columns: Sequence[str]
) -> PipelineModel:
    """Fit stages that assemble `features` from mean-imputed inputs and missing-value indicators.

    Every input gets an indicator, since any may be null at inference time. Columns that are all
    null in the training data are excluded, as they have no mean and nothing to learn from.
    """
    non_null_counts = train_df.agg(*map(F.count, input_columns)).collect()[0]
    usable_columns = [
        name
        for name, count in zip(input_columns, non_null_counts, strict=True)
        if count
    ]
    suffixes = "given", "filled", "missing"
    raw_columns, imputed_columns, indicator_columns = (
        [f"{name}_{suffix}" for name in usable_columns] for suffix in suffixes
    )
    select_exprs = (
        f"double({c}) AS {c}_given, double({c} IS NULL) AS {c}_missing"
        for c in usable_columns
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT {', '.join(['*', *select_exprs])} FROM __THIS__"
        ),
        Imputer(strategy="mean", inputCols=raw_columns, outputCols=imputed_columns),
        VectorAssembler(
            inputCols=imputed_columns + indicator_columns, outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)
