"""Read text files as numbered lines, for input too malformed for a CSV reader or where line order matters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    parse_url,
    regexp_extract,
    replace,
    url_decode,
)

from tickloom.files import HadoopFileSystem
from tickloom.operators.ordered import with_running_aggregates
from tickloom.schemas import FILE_LINE_SCHEMA


def read_lines(
    spark: SparkSession, root: str, glob_pattern: str = "*", folder_part: str = ""
) -> DataFrame:
    """Read the matching files under `root` as rows of `folder`, `file_name`, `line_no` (1-based) and `line_text`.

    `folder` is the file's directory relative to `root`, and must contain `folder_part`; other files
    aren't opened. Large files are read in splits, and each split's line numbers are offset by the
    line count of the preceding splits.
    """
    root_depth = HadoopFileSystem(spark, root).depth(root)
    # The path is a URI, where "+" is literal. Escape it so that url_decode doesn't turn it into a space.
    path = url_decode(
        replace(parse_url("_metadata.file_path", lit("PATH")), lit("+"), lit("%2B"))
    )
    relative_path_regex = rf"(?s)\A(?:/[^/]+){{{root_depth}}}/?(.*)/([^/]+)\z"
    lines = (
        spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob_pattern)
        .text(root)
        .select(
            regexp_extract(path, relative_path_regex, 1).alias("folder"),
            regexp_extract(path, relative_path_regex, 2).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line_text"),
        )
        .filter(col("folder").contains(folder_part))
        .withColumn("position", monotonically_increasing_id())
    )
    numbered_df = with_running_aggregates(
        lines, ["folder", "file_name"], col("split"), ["position"], F.sum, lines=lit(1)
    )
    return numbered_df.withColumn(
        "line_no", coalesce("lines_before", lit(0)) + 1
    ).select(*FILE_LINE_SCHEMA)
