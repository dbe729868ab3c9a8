import pytest
from pyspark.sql import functions as F
from lacuna.operators.encoding import CategoryEncoder
from lacuna.operators.scaling import fit_scaling, standardize, unstandardize
from lacuna.sources.tables import create_literal_table
from tests.support import NAN, collect_tuples, values


def texts(spark, *words):
    return create_literal_table(spark, enumerate(words), "id int, word string")


def test_encoding_uses_code_point_order_and_round_trips(spark, any_size):
    df = texts(spark, "b", "😀", "", None, "ﬀ", "B", "b ", "b")
    encoder = CategoryEncoder.fit(df, ["word"])
    encoded_df = encoder.encode(df, ["word"])
    assert values(encoded_df, "word", "id") == [2, 5, 0, None, 4, 1, 3, 2]
    assert collect_tuples(encoder.decode(encoded_df, ["word"])) == collect_tuples(df)


def test_decode_rounds_half_to_even_and_clamps_to_range(spark):
    encoder = CategoryEncoder.fit(texts(spark, *"abcd"), ["word"])
    estimates_df = create_literal_table(
        spark, enumerate([0.5, 1.5, 2.5, 9, -3, NAN]), "id int, word double"
    )
    assert values(encoder.decode(estimates_df, ["word"]), "word", "id") == [
        "a",
        "c",
        "c",
        "d",
        "a",
        None,
    ]


def test_one_hot_encodes_unseen_categories_as_zeros(spark):
    one_hot_df = CategoryEncoder.fit(texts(spark, "a", "b"), ["word"]).one_hot(
        texts(spark, "b", "a", "z", None), ["word"]
    )
    assert values(one_hot_df, "word", "id") == [[0, 1], [1, 0], [0, 0], [0, 0]]


def test_scaling_uses_population_stddev_and_round_trips(spark):
    df = create_literal_table(spark, enumerate([1, 2, 3, 4, None]), "id int, x double")
    scaling = fit_scaling(df, ["x"])
    assert scaling.first() == (2.5, pytest.approx(1.118034))
    restored_df = unstandardize(standardize(df, ["x"], scaling), ["x"], scaling)
    assert values(restored_df, "x", "id") == pytest.approx([1, 2, 3, 4, None])


def test_constant_column_has_unit_scale_across_partitions(spark):
    assert fit_scaling(
        spark.range(0, 343, 1, 7).withColumn("x", F.lit(0.1)), ["x"]
    ).first() == (0.1, 1)
