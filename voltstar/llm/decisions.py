"""Taking documents out of a corpus by what an operator found in their texts.

Ids can repeat: two texts may share one, and a row may have been stored twice.
So a decision names the id and the text, and leaves other texts of the same id
alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar.operators.relations import bounded_broadcast


def document_key() -> Column:
    """Id and digest of the text as one value, which orders by id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("digest"))


def documents_except(docs: DataFrame, keys: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` without those whose key is in column ``doc`` of ``keys``; with
    ``how`` left_semi, only those."""
    named = keys.select(F.col("doc.doc_id").alias("id"), F.col("doc.digest").alias("digest"))
    same = F.col("d.doc_id").eqNullSafe(F.col("k.id")) & (F.xxhash64("d.text") == F.col("k.digest"))
    return docs.alias("d").join(bounded_broadcast(named, keys.count()).alias("k"), same, how)
