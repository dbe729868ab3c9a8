"""Store a mixed-type table as z-scores, and restore its numeric and categorical values from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import (
    CATEGORICAL,
    column,
    feature_columns,
    get_feature_role,
    split_by_role,
)
from lacuna.operators.encoding import CategoryEncoder, category_dictionary
from lacuna.operators.scaling import fit_scaling, standardize, unstandardize
from lacuna.sources.tables import create_literal_table, read_table, write_table

Z_SCORES = "z_scores"


def store_standardized(df: DataFrame, key: str, folder: str) -> DataFrame:
    """Write the key and feature z-scores, plus the roles, scaling parameters and category dictionary to invert them.

    Categorical features are first label-encoded in sorted order. Missing values are filled with 0 (the mean), unless
    the feature has no observed values.
    """
    features = feature_columns(df, [key])
    _, categorical_cols = split_by_role(df, features)
    roles = [(name, get_feature_role(df.schema[name].dataType)) for name in features]
    write_table(
        create_literal_table(df.sparkSession, roles, "feature string, role string"),
        folder,
        "roles",
    )
    encoder = CategoryEncoder.of(
        write_table(category_dictionary(df, categorical_cols), folder, "code_book")
    )
    encoded_df = encoder.encode(
        df.select(key, *map(column, features)), categorical_cols
    )
    scaling = write_table(fit_scaling(encoded_df, features), folder, "scaling")
    scaling_stats = scaling.first()
    fill_exprs = {
        name: F.zeroifnull(column(name))
        for name in features
        if scaling_stats[f"{name}_mean"] is not None
    }
    return write_table(
        standardize(encoded_df, features, scaling).withColumns(fill_exprs),
        folder,
        "standardized",
    )


def restore_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the numeric and categorical values, keeping the standardized values in the ``z_scores`` struct.

    An originally missing value is restored as its feature's mean, or as the category of the rounded mean code.
    """
    roles = dict(read_table(spark, folder, "roles").collect())
    standardized_df = read_table(spark, folder, "standardized")
    features = [name for name in standardized_df.columns if name in roles]
    standardized_df = standardized_df.withColumn(
        Z_SCORES, F.struct(*(column(name).alias(name) for name in features))
    )
    unscaled_df = unstandardize(
        standardized_df, features, read_table(spark, folder, "scaling")
    )
    categorical_cols = [name for name in features if roles[name] == CATEGORICAL]
    return CategoryEncoder.of(read_table(spark, folder, "code_book")).decode(
        unscaled_df, categorical_cols
    )
