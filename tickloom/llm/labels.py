"""Select labelled documents for classifier training."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from tickloom.workspace import materialize

_HASH_BUCKETS = 1 << 40


class HeldOutFold(NamedTuple):
    """A holdout split: documents where the CRC-32 of the id string, modulo `modulus`, equals `remainder`."""

    modulus: int
    remainder: int

    def holds(self, id_col: str = "doc_id") -> Column:
        """Return whether a document is held out. Null ids are never held out."""
        checksum = crc32(col(id_col).cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return `doc_id` and `label` for the rows outside the holdout split."""
        return labels.filter(~self.holds()).select(
            "doc_id", col(label_col).alias("label")
        )


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` labelled documents by id hash and return their `doc_id` and `label`.

    Labels other than 0 and 1 are ignored, as are ids that are null, not in `docs` or have conflicting labels.
    """
    valid_labels = materialize(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select(
            "doc_id", "label", pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS)).alias("lot")
        )
    )
    # Downsample first so that each partition doesn't send `max_rows` candidates to the global limit.
    sample_fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    sampled = (
        valid_labels.filter(col("lot") < sample_fraction * _HASH_BUCKETS)
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )
    return materialize(sampled.drop("lot"))
