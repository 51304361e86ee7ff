"""Column functions: Java-style split, trim, UTF-16 length, Han runs and buckets."""

from pyspark.sql import functions as F

from sluice.functions.text import (
    first_code_unit_bucket,
    han_runs,
    int_percent,
    split_fields,
    trim_control,
    utf16_length,
    word_terms,
)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_like_java(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"], "": [""], "   ": [],
             "a\tb c": ["a\tb", "c"]}
    for text, expected in cases.items():
        assert one(spark, split_fields(F.col("s")), text) == expected, text


def test_split_on_tab_and_comma(spark):
    assert one(spark, split_fields(F.col("s"), "\t"), "a b\t\tc\t\t") == ["a b", "", "c"]
    assert one(spark, split_fields(F.col("s"), ","), "x,,y,,") == ["x", "", "y"]


def test_trim_control_strips_up_to_space(spark):
    assert one(spark, trim_control(F.col("s")), "\t a,b \r\n") == "a,b"
    assert one(spark, trim_control(F.col("s")), "　x") == "　x"


def test_utf16_length_counts_surrogates(spark):
    assert one(spark, utf16_length(F.col("s")), "a😀") == 3
    assert one(spark, utf16_length(F.col("s")), "数据") == 2


def test_han_runs(spark):
    assert one(spark, han_runs(F.col("s")), "数据 ab 分析师") == ["数据", "分析师"]
    assert one(spark, han_runs(F.col("s")), "ab|cd") == []


def test_word_terms_bigrams_and_runs(spark):
    terms = one(spark, word_terms(F.col("s")), "数据分析 Spark3 x，好")
    assert sorted(terms) == sorted(["数据", "据分", "分析", "Spark3", "x"])


def test_first_code_unit_bucket(spark):
    assert one(spark, first_code_unit_bucket(F.col("s"), 3), "") == 0
    assert one(spark, first_code_unit_bucket(F.col("s"), 3), "a") == ord("a") % 3
    # U+1D4B3 starts with the high surrogate 0xD835.
    assert one(spark, first_code_unit_bucket(F.col("s"), 3), "\U0001D4B3x") == 0xD835 % 3


def test_int_percent_truncates(spark):
    row = spark.range(1).select(int_percent(F.lit(2), F.lit(3)).alias("a"),
                                int_percent(F.lit(1), F.lit(3)).alias("b")).first()
    assert (row.a, row.b) == (66, 33)


def test_long_inner_runs_of_separators_split_in_one_pass(spark):
    """A pattern that looks for trailing separators at every one of 200,000 spaces would take minutes."""
    line = "a" + " " * 200_000 + "b  "
    fields = spark.createDataFrame([(line,)], "line string").select(F.size(split_fields("line", " "))).first()[0]
    assert fields == 200_001
