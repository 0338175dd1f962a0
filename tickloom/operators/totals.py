"""Word counts and exact sums, used as cluster smoke tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from tickloom.functions.text import split_into_words


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each word in a column of a batch or streaming DataFrame."""
    return (
        df.select(explode(split_into_words(column)).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def compute_exact_total(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count and sum of an integer column, summed as a decimal to avoid overflow."""
    total = coalesce(F.sum(col(column).cast("decimal(28,0)")), lit(0)).cast(
        "decimal(38,0)"
    )
    return df.agg(count(column).alias("value_count"), total.alias("total"))
