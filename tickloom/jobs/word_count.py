"""Word count job for text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, substr, substring_index

from tickloom.operators.totals import count_words


def count_words_in_files(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    lines_per_file: int = 1_000_000,
) -> None:
    """Write one `(word,count)` line per word to a new directory, or print the lines if `output_path` is not set."""
    counts = count_words(spark.read.text(input_path, recursiveFileLookup=True), "value")
    lines = counts.select(concat(lit("("), "word", lit(","), "occurrences", lit(")")))
    if output_path:
        lines.write.option("maxRecordsPerFile", lines_per_file).text(output_path)
        return
    for (line,) in lines.toLocalIterator():
        print(line)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved word counts. Lines are split on the last comma, since words may contain commas and parentheses."""
    line = col("value")
    count_suffix = substring_index(line, ",", -1)
    return spark.read.text(path).select(
        substr(line, lit(2), length(line) - length(count_suffix) - 2).alias("word"),
        substring_index(count_suffix, ")", 1).cast("bigint").alias("occurrences"),
    )
