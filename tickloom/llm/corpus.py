"""Text corpus table schemas and the DataFrame helpers shared by corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from tickloom.operators.rows import top_n_per_key
from tickloom.schemas import to_ddl

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `data_dir` with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(empty_if_null(text), lit(r"[^ \t-\r]+")).cast("bigint")


def wrap_rows(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `temp_cols` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Undo `wrap_rows` and add the result columns, replacing any input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *(column.alias(name) for name, column in results.items()),
    )


def deduplicate_by_key(
    rows: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row per `key` in `keys_to_keep`, which must be distinct. Ties are broken by a hash of the whole row."""
    deduplicated = top_n_per_key(
        wrap_rows(rows, key=key), ["key"], [xxhash64(col("row").cast("string"))], 1
    )
    return unwrap_rows(deduplicated.join(keys_to_keep.toDF("key"), "key"))
