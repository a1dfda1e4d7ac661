"""Finding benchmark items inside training documents, edited copies included.

The seeds of an item are its pairs of neighbouring words. A document has such a
pair where the two words follow each other, or have one word between them. An
edit breaks few pairs, so a copy that scores high enough keeps a known number of
them close together. Only where a document has as many, its words are aligned
with the item (Smith-Waterman), which scores copies with changed, added or
missing words. Documents are never shuffled: the items go to them in blocks of
bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.llm.decisions import document_key, documents_except
from voltstar.llm.words import Words, pieces, words_of
from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

#: Items sent to the tasks at once; more items take more passes.
ITEMS_AT_ONCE = 20_000
#: Pairs of a document's seed and an item that are handled at once.
HITS_AT_ONCE = 1_000_000
#: Cells of the alignment tables' rows that are handled at once.
CELLS_AT_ONCE = 250_000
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_PADDING_DOC, _PADDING_ITEM = np.uint64(1), np.uint64(2)


def pairs_of(words: Words, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of words ``step`` apart inside a row, with the index
    of each pair's first word."""
    rows = words.rows
    at = np.flatnonzero(rows[step:] == rows[:-step])
    return words.hashes[at] * np.uint64(3) + words.hashes[at + step], at


class Items:
    """A block of items: word hashes, and sorted seeds with their items.

    A copy of n words may lose 2n(1 - least) points. A changed or missing word
    costs three and breaks two pairs, one cut off at an end costs two and
    breaks one, and two added words cost two and break one. So two thirds of
    those points is the most pairs that a copy can lack, and ``needed`` is what
    is left. Half of that can be spared: the pairs that most items share.
    """

    def __init__(self, ids: list, texts: list, least: float):
        self.ids, self.words = ids, words_of(pa.array(texts, pa.string()))
        self.size = np.diff(self.words.first)
        #: The most words of a document that a copy takes up.
        self.reach = np.floor((3 - 2 * least) * self.size + 1e-9).astype(np.int64)
        seeds, at = pairs_of(self.words, 1)
        wide, wide_at = pairs_of(self.words, 2)
        # Of three words, the middle one may be changed.
        three = self.size[self.words.rows[wide_at]] == 3
        seeds, item = np.concatenate([seeds, wide[three]]), self.words.rows[np.concatenate([at, wide_at[three]])]
        seeds, item = seeds[self.size[item] >= 3], item[self.size[item] >= 3]
        left = self.size - 1 - np.floor(4 * self.size * (1 - least) / 3 + 1e-9).astype(np.int64)
        spared = np.maximum(left - 1, 0) // 2
        self.needed = np.maximum(left, 1) - spared
        _, slot, shared = np.unique(seeds, return_inverse=True, return_counts=True)
        order = np.lexsort((-shared[slot], item))
        seeds, item = seeds[order], item[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) >= spared[item]
        order = np.argsort(seeds[kept], kind="stable")
        self.item = item[kept][order]
        self.seeds, first = np.unique(seeds[kept][order], return_index=True)
        self.first = np.append(first, len(self.item))


def align(documents: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each pair of rows, and the place in the
    document row where it ends."""
    count, width = documents.shape
    slope = -_GAP * np.arange(width + 1)
    above = np.zeros((count, width + 1), dtype=np.int32)
    best, end = np.zeros(count, dtype=np.int32), np.zeros(count, dtype=np.int64)
    for k in range(items.shape[1]):
        step = np.where(documents == items[:, k:k + 1], _MATCH, _MISMATCH)
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + _GAP), 0)
        above = np.maximum.accumulate(here + slope, axis=1) - slope
        top = above.argmax(axis=1)
        score = above[np.arange(count), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best, end


def _hits(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Words of the documents where a seed begins, ascending, and the seed."""
    places, seeds = [], []
    for step in (1, 2):
        pairs, at = pairs_of(words, step)
        seed = np.minimum(np.searchsorted(items.seeds, pairs), len(items.seeds) - 1)
        hit = np.flatnonzero(items.seeds[seed] == pairs)
        places.append(at[hit])
        seeds.append(seed[hit])
    place, seed = np.concatenate(places), np.concatenate(seeds)
    order = np.argsort(place, kind="stable")
    return place[order], seed[order]


def _likely(words: Words, items: Items) -> np.ndarray:
    """Row, item and section of the documents where a copy may begin; a section
    has as many words as the item."""
    place, seed = _hits(words, items) if len(items.seeds) else (np.zeros(0, np.int64),) * 2
    times = np.diff(items.first)[seed]
    total, rows = np.cumsum(times), words.rows
    found, low = [np.zeros((3, 0), np.int64)], 0
    while low < len(place):
        done = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + HITS_AT_ONCE, side="right")))
        # A copy that begins in this part may reach into the next one.
        stop = int(np.searchsorted(place, place[high - 1] + items.reach.max()))
        many = times[low:stop]
        entry = np.repeat(items.first[seed[low:stop]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        item, at = items.item[entry], np.repeat(place[low:stop], many)
        order = np.argsort(item, kind="stable")
        item, at = item[order], at[order]
        last = np.arange(len(item)) + items.needed[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        enough = inside[(item[last] == item[inside]) & (at[last] - at[inside] < items.reach[item[inside]]) & (rows[at[last]] == rows[at[inside]])]
        item, at = item[enough], at[enough]
        found.append(np.stack([rows[at], item, at // items.size[item]]))
        low = high
    return np.unique(np.concatenate(found, axis=1), axis=1)


def find_items(texts: pa.Array, items: Items, least: float) -> tuple[np.ndarray, ...]:
    """Row, item, score (1: a whole exact copy), and last word of each copy."""
    words = words_of(texts)
    row, item, section = _likely(words, items)
    order = np.argsort(items.size[item], kind="stable")
    row, item, section = row[order], item[order], section[order]
    found, low = [], 0
    while low < len(row):
        high = low + max(1, CELLS_AT_ONCE // int(items.size[item[low]] + 2 * items.reach[item[low]]))
        r, t, s = row[low:high], item[low:high], section[low:high] * items.size[item[low:high]]
        low = high
        begin = np.maximum(s - items.reach[t], words.first[r])
        stop = np.minimum(s + items.size[t] + items.reach[t], words.first[r + 1])
        window = begin[:, None] + np.arange((stop - begin).max())
        text = np.where(window < stop[:, None], words.hashes[np.minimum(window, len(words.hashes) - 1)], _PADDING_DOC)
        place = items.words.first[t][:, None] + np.arange(items.size[t].max())
        item_words = np.where(place < items.words.first[t + 1][:, None],
                              items.words.hashes[np.minimum(place, len(items.words.hashes) - 1)], _PADDING_ITEM)
        score, end = align(text, item_words)
        score = score / (_MATCH * items.size[t])
        good = score >= least
        found.append((r[good], t[good], score[good], (begin + end - words.first[r])[good]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 4


def benchmark_matches(docs: DataFrame, items: DataFrame, least: float = 0.5, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of document and item: both ids, ``score`` (1 for a whole exact
    copy, ``least`` or more) and ``end_word``, where the best copy ends. Every copy
    that scores a half or more is found; with a smaller ``least``, those below a
    half are found if two neighbouring words are left.

    Items and documents without text, and items of fewer than three words,
    match nothing. Repeated document rows match separately; a repeated item
    matches once for each of its rows. Other columns are ignored. Without
    documents or items the result is empty.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-matches")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text <> ''")
    known = items.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("text <> ''")
    blocks = -(-known.count() // ITEMS_AT_ONCE) or 1
    found = None
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        matches = _match_block(texts, Items([r["item"] for r in part], [r["text"] for r in part], least), least, scratch,
                               known.schema["item"].dataType.simpleString())
        found = matches if found is None else found.union(matches)
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "score", "end_word")


def _match_block(texts: DataFrame, items: Items, least: float, scratch: Scratch, item_kind: str) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast(items)

    def match(batches):
        for batch in pieces(batches, "text"):
            row, item, score, end = find_items(batch.column("text"), sent.value, least)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for r, t, s, e in zip(row.tolist(), item.tolist(), score.tolist(), end.tolist()):
                best[r, t] = max(best.get((r, t), (0.0, 0)), (s, e))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([r for r, _ in best], pa.int32())),
                 pa.array([sent.value.ids[t] for _, t in best], type=sent_type),
                 pa.array([s for s, _ in best.values()], pa.float64()), pa.array([e for _, e in best.values()], pa.int64())],
                names=["id", "item", "score", "end_word"])

    sent_type = pa.array(items.ids).type if items.ids else pa.int64()
    return scratch.store(texts.mapInArrow(
        match, f"id {texts.schema['id'].dataType.simpleString()}, item {item_kind}, score double, end_word long"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    held = benchmark_matches(docs.select(document_key().alias("doc"), "text"), read_table(spark, source_dir, "benchmark"),
                             id_column="doc")
    return documents_except(docs, held.select("doc").distinct())
