"""Dropping lines that many documents share.

Two Bloom filters of fixed size note the lines seen in one document and those
seen in two or more. They are filled per task, merged, and broadcast. Only
lines in the second filter are shuffled, which confirms by exact digest how
many documents have each and which is the first; most lines occur once and
never leave their task. A fuller filter lets more lines through to the exact
count and changes no result.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

#: Bits of each filter: 8 MB, for about four million different lines with few
#: false alarms.
FILTER_BITS = 1 << 26
_PROBES = 4
_TRIMMED = b" \t\n\x0b\x0c\r"


def line_digests(text: str | None) -> list[bytes]:
    """Digest of each line's key: trimmed, A-Z in lower case; b"" if empty."""
    keys = [line.strip(_TRIMMED).lower() for line in (text or "").encode().split(b"\n")]
    return [md5(key, usedforsecurity=False).digest() if key else b"" for key in keys]


class SeenFilter:
    """Hashes seen at least once and at least twice, as packed bits."""

    def __init__(self, bits: int):
        size = -(-bits // 8)
        self.once, self.twice = np.zeros(size, dtype=np.uint8), np.zeros(size, dtype=np.uint8)

    def _places(self, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Byte and bit of every probe of each digest."""
        places = np.frombuffer(b"".join(digests), dtype="<u4").reshape(-1, _PROBES).astype(np.int64) % (8 * len(self.twice))
        return places >> 3, np.uint8(1) << (places & 7).astype(np.uint8)

    def add(self, digests: list[bytes]) -> None:
        """Note the different digests of one document."""
        at, bit = self._places(digests)
        again = ((self.once[at] & bit) > 0).all(axis=1)
        np.bitwise_or.at(self.twice, at[again], bit[again])
        np.bitwise_or.at(self.once, at, bit)

    def repeated(self, digests: list[bytes]) -> np.ndarray:
        at, bit = self._places(digests)
        return ((self.twice[at] & bit) > 0).all(axis=1)

    def merge(self, once: bytes, twice: bytes) -> None:
        """Add another filter of the same size."""
        other = np.frombuffer(once, np.uint8)
        self.twice |= self.once & other
        self.twice |= np.frombuffer(twice, np.uint8)
        self.once |= other

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"once": [self.once.tobytes()], "twice": [self.twice.tobytes()]})


_FILTER_ROW = "once binary, twice binary"


def repeated_lines_filter(texts: DataFrame, bits: int) -> bytes:
    """The packed twice-seen filter over all ``texts``, merged in two steps."""
    def fill(batches):
        seen = SeenFilter(bits)
        for batch in batches:
            for text in batch.column("text"):
                seen.add([d for d in set(line_digests(text.as_py())) if d])
        yield seen.row()

    def merge(batches):
        seen = SeenFilter(bits)
        for batch in batches:
            for once, twice in zip(batch.column("once"), batch.column("twice")):
                seen.merge(once.as_py(), twice.as_py())
        yield seen.row()

    parts = texts.select("text").mapInArrow(fill, _FILTER_ROW)
    for tasks in (16, 1):
        parts = parts.repartition(tasks).mapInArrow(merge, _FILTER_ROW)
    return bytes(parts.collect()[0]["twice"])


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def drop_common_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False, id_column: str = "doc_id",
                      text_column: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without the lines found in at least ``min_documents`` rows,
    and with the new columns ``n_lines`` (before) and ``n_dropped``.

    Lines are compared trimmed and with A-Z in lower case; empty lines stay.
    With ``keep_first``, the row with the smallest id keeps its copies of a
    line (a null id never counts as the first). A null text counts as one
    empty line and stays null. Repeated rows count as separate documents.
    Other columns pass through unchanged, whatever their names.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    rest = [c for c in docs.columns if c != text_column]
    packed = docs.select(F.struct(*map(quoted, rest)).alias("rest") if rest else F.struct(F.lit(0)).alias("rest"),
                         F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.xxhash64(id_column, text_column).alias("row_key"))
    twice = docs.sparkSession.sparkContext.broadcast(repeated_lines_filter(packed.where("text <> ''"), filter_bits))

    def suspects(batches):
        seen = SeenFilter(0)
        seen.twice = np.frombuffer(twice.value, np.uint8)
        for batch in batches:
            row, found = [], []
            for i, text in enumerate(batch.column("text")):
                digests = [d for d in set(line_digests(text.as_py())) if d]
                if digests:
                    repeated = [d for d, again in zip(digests, seen.repeated(digests)) if again]
                    found += repeated
                    row += [i] * len(repeated)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int32())), batch.column("row_key").take(pa.array(row, pa.int32())),
                 pa.array(found, pa.binary())], names=["id", "row_key", "line"])

    kind = packed.schema["id"].dataType.simpleString()
    suspected = scratch.store(packed.where("text <> ''").select("id", "row_key", "text").mapInArrow(
        suspects, f"id {kind}, row_key long, line binary"))
    common = scratch.store(suspected.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first_id"))
                           .where(F.col("documents") >= min_documents).select("line", "first_id"))
    dropped = suspected.join(common, "line")
    if keep_first:
        dropped = dropped.where(~F.col("id").eqNullSafe(F.col("first_id")))
    dropped = dropped.groupBy("row_key").agg(F.collect_set("line").alias("lines"))
    marked = packed.drop("id").join(dropped, "row_key", "left").drop("row_key")

    def rewrite(batches):
        for batch in batches:
            texts, before, gone = [], [], []
            for text, lines in zip(batch.column("text"), batch.column("lines")):
                text, lines = text.as_py(), lines.as_py()
                before.append((text or "").count("\n") + 1)
                kept = text
                if lines:
                    lines = set(lines)
                    kept = [x for x, digest in zip(text.split("\n"), line_digests(text)) if digest not in lines]
                    gone.append(before[-1] - len(kept))
                    kept = "\n".join(kept)
                else:
                    gone.append(0)
                texts.append(kept)
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                                              pa.array(gone, pa.int64())], names=["rest", "text", "n_lines", "n_dropped"])

    written = marked.select("rest", "text", "lines").mapInArrow(
        rewrite, StructType([packed.schema["rest"]]).add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
    columns: list[Column] = [F.col("text").alias(c) if c == text_column else F.col("rest").getField(c).alias(c)
                             for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return written.select(*columns, "n_lines", "n_dropped")


def documents_without_common_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped because ten or more documents
    have them, and the digest of the text that stays."""
    kept = drop_common_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def keep_first_copy_of_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in which a line shared by ten or more documents stays only in
    the first. Documents left without any line by that go.

    A null text counts as one empty line and stays, as does an empty one. Of
    rows with one id, all count as the first. Every other column passes through
    unchanged, whatever its name; ``n_chars`` is counted anew.
    """
    whole = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), "doc_id", "text")
    kept = drop_common_lines(whole, keep_first=True).where("n_dropped < n_lines")
    anew = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[anew.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
