"""Labelled documents to learn from, and those held out to test on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, at most.
MOST_LABELLED = 20_000


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id as text; a
    document without id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``most`` labelled documents
    that are not held out, drawn by a hash of their ids."""
    drawn = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
             .where(~is_held_out()).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")
