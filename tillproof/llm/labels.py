"""Training labels for the classifiers, and the hold-out split used for evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HoldOut:
    """A hold-out fold. Documents are assigned to one of ``folds`` by the CRC-32 of their id cast to a string."""

    folds: int
    fold: int

    def holds(self) -> Column:
        """Return whether a row's ``doc_id`` is in the hold-out fold; false for a null id."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.fold
        )


def get_training_labels(
    labels: DataFrame, label_col: str, hold_out: HoldOut | None = None
) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id`` from the 0/1 column ``label_col``, excluding held-out rows.

    Rows with a null id or label are dropped, as are documents with conflicting labels.
    """
    train_df = labels.filter(~hold_out.holds()) if hold_out else labels
    flags_df = train_df.select(
        "doc_id", F.col(label_col).cast("boolean").alias("flag")
    ).dropna()
    aggregated_df = flags_df.groupBy("doc_id").agg(
        F.bool_and("flag").alias("label"), F.bool_or("flag").alias("ever")
    )
    return aggregated_df.filter("label = ever").drop("ever")
