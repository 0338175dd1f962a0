"""Build the sparse document-shingle incidence matrix and generate candidate groups for the similarity join.

All pruning uses bounds derived from set sizes, so there are no false negatives. See Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008), for the bounds on rare shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.aggregates import sum_where
from tickloom.llm.shingles import prefix_shingles, shingle_set
from tickloom.operators.rows import join_aggregate_skew_safe
from tickloom.session import unless_set
from tickloom.workspace import materialize, materialize_result

# Extra prefix fraction, on top of the fraction of shingles that a row can leave unshared and still match.
_PREFIX_MARGIN = 0.15

# Stored shingles are denser than text, so read one file per task to limit the matrix cells each task holds.
_ONE_FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "1g"}
# Let Spark split a heavily duplicated join key across tasks, even though deduplication then needs another shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents match if their sets of `width`-word shingles overlap in at least `percent` of their union.
    A matrix block is limited to about `block_rows` rows or `block_cells` cells, whichever is reached first.
    These limits bound task memory and do not affect results.
    """

    width: int = 5
    percent: int = 80
    block_rows: int = 128
    block_cells: int = 500_000

    def __post_init__(self):
        if (
            min(self.width, self.block_rows, self.block_cells) < 1
            or not 1 <= self.percent <= 100
        ):
            raise ValueError(
                "sizes must be at least 1, and percent must lie between 1 and 100"
            )


def identity() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def shingle_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's `row` id, `document` key, and shingle set `size`, `digest` and prefix (`leading`)."""
    prefix_fraction = 1 - config.percent / 100 + _PREFIX_MARGIN
    shingle_sets = docs.select(
        identity().alias("document"),
        prefix_shingles("text", config.width, prefix_fraction).alias("set"),
    )
    return materialize(
        shingle_sets.select(
            monotonically_increasing_id().alias("row"), "document", "set.*"
        )
    )


def prefix_filter_sets(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Apply the prefix filter and return the distinct candidate sets and the exclusive pairs.

    Candidates are the non-empty sets that have duplicates or may match another set (`can_link`), each with its
    minimum `row` and `document`. At most `n_open` of a set's shingles can be shared outside its exclusive pairs.
    An exclusive pair has `row`, `partner` and `n_columns`, the number of prefix shingles found only in those two.
    """
    counts = _count_exclusive_shingles(shingle_sets)
    size = col("size")
    n_rows = col("n_rows")
    distinct_sets = (
        shingle_sets.filter(size > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("row"),
            F.min("document").alias("document"),
            count("*").alias("n_copies"),
        )
    )
    counts_per_row = counts.select(
        explode(array("row", "partner")).alias("row"), "n_rows", "n_columns"
    )
    # Every duplicate of a set contains its shingles, so a shingle with exactly `n_copies` rows is in no other set.
    is_exclusive = n_rows == col("n_copies")
    candidate_sets = (
        distinct_sets.join(counts_per_row, "row", "left")
        .groupBy(*distinct_sets.columns)
        .agg(
            (
                100 * (size - sum_where(is_exclusive, "n_columns"))
                >= config.percent * size
            ).alias("can_link"),
            (size - sum_where(is_exclusive | (n_rows == 2), "n_columns")).alias(
                "n_open"
            ),
        )
        .filter(col("can_link") | (col("n_copies") > 1))
    )
    return materialize(candidate_sets), counts.filter(n_rows == 2).drop("n_rows")


def build_matrix_rows(
    docs: DataFrame, candidate_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `row`, `document`, `size`, `n_open` and all `shingles` for each candidate set that may have a match."""
    matchable_sets = candidate_sets.filter("can_link").select(
        "row", "document", "size", "n_open"
    )
    # Force a sort-merge join: the candidates grow with the corpus, so they must not be broadcast.
    texts = (
        docs.select(identity().alias("identity"), "text")
        .join(matchable_sets.hint("merge"), col("identity") == col("document"))
        .dropDuplicates(["document"])
    )
    shingles = shingle_set("text", config.width)["shingles"]
    with unless_set(docs.sparkSession, _SKEW_JOIN_CONF):
        return materialize(
            texts.select(*matchable_sets.columns, shingles.alias("shingles"))
        )


def build_candidate_groups(
    rows: DataFrame, exclusive_pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return groups (`hub`, `row`, `size`, `reach`) such that every similar pair shares one, within size bounds.

    Each rare shingle assigns its rows to the group of its most typical row, the hub. Near-duplicates share
    many rare shingles but few hubs, so each is replicated only a few times. `reach` is the largest set size
    that the row can match in that group. A row with a low `n_open` can only match its partners in
    `exclusive_pairs`, so it is left out of the shingle frequency count.
    """

    def build_groups() -> DataFrame:
        open_rows = rows.filter(100 * col("n_open") >= config.percent * col("size"))
        return (
            _candidates_by_hub(_rare_cells(open_rows, config.percent))
            .unionByName(_candidates_by_pair(rows, exclusive_pairs, config.percent))
            .groupBy("hub", "row", "size")
            .agg(F.max("reach").alias("reach"))
        )

    return materialize_result(rows.sparkSession, build_groups)


def size_bounds() -> tuple[Column, Column]:
    """Return the per-group aggregates required by `within_size_bounds`."""
    return F.min("size").alias("least_size"), F.max("reach").alias("most_reach")


def within_size_bounds() -> Column:
    """Return the length filter: whether set sizes allow a row to match any row in a group."""
    return (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))


def n_blocks(config: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks that a group of rows needs."""
    block_count = ceil(
        greatest(count("*") / config.block_rows, F.sum("size") / config.block_cells)
    )
    return least(block_count, count("*")).cast("int")


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count prefix shingles by first `row`, document frequency (`n_rows`) and, if that is 2, the `partner` row.

    The counts are lower bounds on the shingles exclusive to one set or one pair. They are enough to resolve
    most sets, whose remaining shingles are then never shuffled.
    """
    counts = (
        shingle_sets.select("row", explode("leading").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("row").alias("row"),
            count("*").alias("n_rows"),
            F.max("row").alias("last_row"),
        )
        .groupBy(
            "row", "n_rows", when(col("n_rows") == 2, col("last_row")).alias("partner")
        )
        .agg(count("*").alias("n_columns"))
    )
    with unless_set(shingle_sets.sparkSession, _ONE_FILE_PER_TASK_CONF):
        return materialize(counts)


def _candidates_by_pair(
    rows: DataFrame, exclusive_pairs: DataFrame, percent: int
) -> DataFrame:
    """Return both rows of each exclusive pair whose maximum overlap meets the threshold. The first is the hub."""
    sizes = rows.select("row", "size", "n_open")
    max_overlap = col("n_columns") + least("n_open", "partner_open")
    first = struct("row", "size", col("partner_size").alias("reach"))
    second = struct(
        col("partner").alias("row"),
        col("partner_size").alias("size"),
        col("size").alias("reach"),
    )
    return (
        exclusive_pairs.join(sizes, "row")
        .join(sizes.toDF("partner", "partner_size", "partner_open"), "partner")
        .filter(
            (100 + percent) * max_overlap
            >= percent * (col("size") + col("partner_size"))
        )
        .select(col("row").alias("hub"), inline(array(first, second)))
    )


def _rare_cells(rows: DataFrame, percent: int) -> DataFrame:
    """Return the cells whose shingle could be the rarest one that a row shares with a similar row.

    The overlap is then at most `tail`, the number of the row's shingles from that one on in rarest-first order,
    which caps the partner's size at `reach`. Each cell is emitted once per size class that a smaller partner
    can fall into.
    """
    cells = rows.select("row", "size", explode("shingles").alias("shingle"))
    frequencies = (
        cells.groupBy("shingle")
        .agg(count("*").alias("weight"))
        .filter(col("weight") > 1)
    )
    frequency_window = Window.partitionBy("row").orderBy(desc("weight"), "shingle")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("size")
    suffix_length = col("tail").cast("bigint")
    min_size = call_function("div", percent * size + 99, lit(100))
    return materialize(
        join_aggregate_skew_safe(cells, frequencies, ["shingle"])
        .withColumns(
            {
                "tail": row_number().over(frequency_window),
                "company": F.sum("weight").over(unbounded_window),
            }
        )
        .filter(suffix_length >= min_size)
        .select(
            "shingle",
            explode(sequence(length(F.bin(min_size)), length(F.bin(size)))).alias(
                "size_class"
            ),
            "row",
            "size",
            (
                call_function("div", suffix_length * (100 + percent), lit(percent))
                - size
            ).alias("reach"),
            (col("company") / size).alias("typicality"),
        )
    )


def _candidates_by_hub(cells: DataFrame) -> DataFrame:
    join_keys = ["shingle", "size_class"]
    shingle_stats = (
        cells.groupBy(*join_keys)
        .agg(
            count("*").alias("n_rows"),
            F.max(struct("typicality", "row"))["row"].alias("hub"),
            *size_bounds(),
        )
        .filter(col("n_rows") > 1)
    )
    return (
        join_aggregate_skew_safe(cells, shingle_stats, join_keys)
        .filter(within_size_bounds())
        .select("hub", "row", "size", "reach")
    )
