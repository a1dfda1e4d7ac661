"""The languages of a document and their shares, for texts in several languages.

Each language is a distribution over letter n-grams, learned from labelled
documents. A document is seen as a mixture of them: expectation-maximisation
finds the share of each language, and a language joins the set only if the
likelihood rises by more than a penalty that grows with the text's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.operators.relations import bounded_broadcast
from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

#: Labelled documents that one language is learned from, at most.
MOST_PER_LANGUAGE = 1_000
UNKNOWN = "und"

_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_SHARED = 0.02      # part of each distribution that all languages have in common
_PENALTY = 3.0      # times the logarithm of the number of n-grams


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the n-grams of the letters of ``text``; a run of
    other characters counts as one blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = is_letter[codes]
    codes = np.where(letter, codes, 32)[np.concatenate(([True], letter[1:] | letter[:-1]))].astype(np.uint64)
    found, value = [], np.zeros(len(codes), np.uint64)
    for n in _ORDERS:
        value = value[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(n)
        found.append((value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - _BUCKET_BITS))
    places = np.concatenate(found).astype(np.int64)
    if len(places) < _BUCKETS // 8:
        places.sort()
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        return places[first], np.diff(first, append=len(places)).astype(float)
    counts = np.bincount(places, minlength=_BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets].astype(float)


def mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows of ``chances``) that make the n-grams most
    likely, and the logarithm of that likelihood."""
    shares, before = np.full(len(chances), 1 / len(chances)), -np.inf
    for _ in range(200):
        mixed = shares @ chances
        likelihood = float(counts @ np.log(mixed))
        if likelihood - before < 0.01:
            break
        before = likelihood
        shares = shares * (chances @ (counts / mixed)) / counts.sum()
    return shares, likelihood


class Languages:
    """N-gram distributions of the languages, one row a language."""

    def __init__(self, chances: np.ndarray):
        self._chances, self._logs = np.ascontiguousarray(chances.T), np.ascontiguousarray(np.log(chances).T)
        self._is_letter = _letters()

    def found_in(self, text: str) -> tuple[dict[int, float], float]:
        """Share of each language found, and how sure the largest is (0 to 1)."""
        buckets, counts = gram_counts(text, self._is_letter)
        alone, total = counts @ self._logs[buckets], counts.sum()
        chances = self._chances[buckets].T
        chosen, likelihood = [int(alone.argmax())], float(alone.max())
        shares, penalty = np.ones(1), _PENALTY * np.log(total + 1)
        while len(chosen) < len(chances):
            # The likelihood is concave, so its slope bounds what a language adds.
            most = chances @ (counts / (shares @ chances[chosen])) - total
            tried = [(*mixture(chances[[*chosen, new]], counts), new) for new in np.flatnonzero(most > penalty) if new not in chosen]
            if not tried:
                break
            better, gained, new = max(tried, key=lambda t: t[1])
            if gained - likelihood <= penalty:
                break
            shares, likelihood = better, gained
            chosen.append(int(new))
        sure = 1 / np.exp((alone - alone.max()) / len(_ORDERS)).sum() if len(chosen) == 1 else shares.max()
        return dict(zip(chosen, shares.tolist())), float(min(sure, 1.0))


def learn_languages(labelled: DataFrame, most: int = MOST_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Names and n-gram distributions of the languages in ``labelled``
    (``doc_id``, ``lang``, ``text``), from up to ``most`` documents of each,
    drawn by a hash of their ids."""
    named = labelled.where("lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = named.select("doc_id", "lang").distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= most).drop("n")
    drawn = Scratch(labelled.sparkSession, "languages").store(drawn)

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        is_letter = _letters()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                buckets, counts = gram_counts(text.as_py(), is_letter)
                seen.setdefault(lang, np.zeros(_BUCKETS))[buckets] += counts
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([c.tobytes() for c in seen.values()], pa.binary())],
                                         names=["lang", "counts"])

    sample = named.select("doc_id", "lang", "text").join(bounded_broadcast(drawn, drawn.count()), ["doc_id", "lang"])
    rows = sorted(sample.select("lang", "text").repartition("lang").mapInArrow(count, "lang string, counts binary").collect())
    if not rows:
        return [], np.zeros((0, _BUCKETS))
    counts = np.array([np.frombuffer(r["counts"]) for r in rows]) + 1e-9
    own = counts / counts.sum(axis=1, keepdims=True)
    common = (own.mean(axis=0) + 1 / _BUCKETS) / 2
    return [r["lang"] for r in rows], (1 - _SHARED) * own + _SHARED * common


def detect_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` (0 to 1) and ``languages`` (the share of
    each language found) of every row of ``docs``.

    Whole texts count, whatever their length. A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing is labelled.
    Between equally likely languages the first by name wins. Repeated rows get
    the same result, and other columns are ignored.
    """
    names, model = learn_languages(labelled)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches):
        languages = Languages(known.value)
        for batch in batches:
            names_found, scores, shares = [], [], []
            for text, has_letter in zip(batch.column("text"), batch.column("has_letter").to_pylist()):
                found, sure = languages.found_in(text.as_py()) if has_letter and names else ({}, 0.0)
                names_found.append(names[max(found, key=found.get)] if found else UNKNOWN)
                scores.append(sure)
                shares.append([(names[i], share) for i, share in found.items()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names_found, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                                             names=["id", "lang_pred", "score", "languages"])

    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), has_letter.alias("has_letter"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(detect, f"id {kind}, lang_pred string, score double, languages map<string,double>").withColumnRenamed("id", id_column)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its main language, learned from the others' labels."""
    docs = read_table(spark, source_dir, "documents")
    found = detect_languages(docs, docs.where(~is_held_out()))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages")
