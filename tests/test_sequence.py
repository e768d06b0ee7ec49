from pyspark.sql import Window
from pyspark.sql import functions as F

from matchmart.operators.sequence import number_within_groups
from tests.conftest import assert_same_rows


def test_numbering_equals_row_number_under_skew(spark):
    # One group holds a third of all rows; order keys have NULLs and ties broken by id.
    hot = spark.range(0, 3000).select(F.lit(1).alias("g"), F.col("id"))
    cold = spark.range(3000, 9000).select((F.col("id") % 500 + 2).alias("g"), F.col("id"))
    df = hot.union(cold).withColumn("t", F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 97))
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    slices = F.coalesce(F.floor(F.col("t") / 10), 100 + F.floor(F.col("id") / 1000))
    got = number_within_groups(df, ["g"], order, slices, "n")
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert_same_rows(got.select("g", "id", "t", "n"), expected.select("g", "id", "t", "n").collect())
