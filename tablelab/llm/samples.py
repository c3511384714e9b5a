"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Remainder of the CRC-32 of the key, written as text, by ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, *, key: str = "doc_id", per_label: int = 3000, max_chars: int = 20_000) -> list[tuple[str, object]]:
    """Texts and labels of at most ``per_label`` rows of every label, for the driver.

    Rows are picked by a hash of their key, so the sample does not depend on
    how the tables are stored.  Texts over ``max_chars`` and null labels or
    texts are left out, which bounds what the driver receives; the sample is
    only for fitting, and scoring covers every text in full.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    picked = (
        labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
        .where(F.col("key").isNotNull() & F.col("label").isNotNull())
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label)
        .drop("place")
    )
    texts = documents.select(F.col(key).alias("key"), "text").where(F.length("text").between(1, max_chars))
    # At most per_label rows of each label, so the picked side is small by construction.
    rows = texts.join(F.broadcast(picked), "key").orderBy("key", "text").collect()
    return [(r["text"], r["label"]) for r in rows]
