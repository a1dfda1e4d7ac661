"""Scoring documents for abusive language, misspelled terms included.

The lexicon is learned: terms that occur in toxic labelled documents and
hardly elsewhere. Its trie is combined with Levenshtein automata into one
deterministic automaton, which reads all words of a batch at once, byte by
byte, and drops a word as soon as no term can follow. The text around each hit
tells a quotation from an insult, and a logistic model weighs both kinds.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.llm.decisions import document_key, documents_except
from voltstar.llm.labelled import is_held_out, training_sample
from voltstar.llm.words import LOWER, byte_view, pieces
from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

MOST_TERMS = 500
#: Terms of fewer bytes must be spelled right.
MISSPELLED_FROM = 5
CONTEXT_BYTES = 80
_WORD = re.compile(rb"[0-9a-z@\x80-\xff]+")
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*b"0123456789@abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
_OPEN_QUOTE = re.compile('[“„«][^”“»]*$')
_CLOSE_QUOTE = re.compile('["”“»]')
#: Verbs and nouns that report speech, in English, German, French and Spanish.
_REPORTED = re.compile(r"\b(said|says|wrote|called|quoted|quote|the word|sagte|schrieb|nannte|wort|dit|écrit|appelé|"
                       r"mot|dijo|escribió|llamó|palabra)\b[^.]*$", re.IGNORECASE)
EXACT, MISSPELLED = 1, 2


class TermAutomaton:
    """Accepts the terms, and longer terms with one byte wrong, missing or
    added. State 0 accepts nothing any more; state 1 is the start."""

    def __init__(self, terms: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for term in terms:
            node = 0
            for byte in term:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = len(term)
        letters = sorted({b for term in terms for b in term})
        self.classes = np.zeros(256, dtype=np.int64)
        self.classes[letters] = np.arange(1, len(letters) + 1)

        def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Adds the states reached when a byte of the term is missing."""
            missing = {(child, 1) for node, errors in states if not errors for child in children[node].values()}
            return frozenset(s for s in states | missing if not (s[1] and (s[0], 0) in states))

        start = closed({(0, 0)})
        number, todo, rows, accepts = {frozenset(): 0, start: 1}, [start], {0: np.zeros(len(letters) + 1, np.int64)}, {0: 0}
        while todo:
            state = todo.pop()
            changed = {(node, 1) for node, errors in state if not errors}
            changed |= {(child, 1) for node, errors in state if not errors for child in children[node].values()}
            other = closed(changed)
            following = {0: other}
            for byte in {b for node, _ in state for b in children[node]}:
                following[byte] = closed(changed | {(children[node][byte], e) for node, e in state if byte in children[node]})
            for target in following.values():
                if target not in number:
                    number[target] = len(number)
                    todo.append(target)
            row = np.full(len(letters) + 1, number[other])
            for byte, target in following.items():
                row[self.classes[byte] if byte else 0] = number[target]
            rows[number[state]] = row
            found = [(e, ends[node]) for node, e in state if node in ends]
            accepts[number[state]] = (EXACT if any(e == 0 for e, _ in found) else
                                      MISSPELLED if any(size >= MISSPELLED_FROM for _, size in found) else 0)
        self.next = np.stack([rows[i] for i in range(len(number))])
        self.accepts = np.array([accepts[i] for i in range(len(number))])

    def match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """EXACT, MISSPELLED or 0 for the words at ``start:end`` of ``data``."""
        kind = np.zeros(len(start), dtype=np.int64)
        word, at, state = np.arange(len(start)), start, np.ones(len(start), dtype=np.int64)
        while len(word):
            over = at == end[word]
            kind[word[over]] = self.accepts[state[over]]
            word, at, state = word[~over], at[~over], state[~over]
            state = self.next[state, self.classes[LOWER[data[at]]]]
            alive = state > 0
            word, at, state = word[alive], at[alive] + 1, state[alive]
        return kind


def is_quoted(before: str, after: str) -> bool:
    """Whether a term between the two stands in quotation marks or is
    introduced as somebody's words."""
    line, rest = before.rpartition("\n")[2], after.partition("\n")[0]
    opened = line.count('"') % 2 == 1 or _OPEN_QUOTE.search(line)
    return bool(opened and _CLOSE_QUOTE.search(rest) or _REPORTED.search(line))


def term_features(texts: pa.Array, automaton: TermAutomaton) -> np.ndarray:
    """Per text, logarithms of: plain hits, misspelled hits, quoted hits, and
    the most plain hits in any one context."""
    data, bounds = byte_view(texts)
    inside = _IN_WORD[data]
    row_start = np.zeros(len(data) + 1, dtype=bool)
    row_start[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | row_start[1:len(data)]
    closes[:-1] &= ~inside[1:] | row_start[1:len(data)]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    kind = automaton.match(data, start, end)
    counts = np.zeros((len(texts), 4))
    last: list[int] = []
    for word in np.flatnonzero(kind):
        row = int(np.searchsorted(bounds, start[word], side="right")) - 1
        low, high = max(bounds[row], start[word] - CONTEXT_BYTES), min(bounds[row + 1], end[word] + CONTEXT_BYTES)
        around = [data[a:b].tobytes().decode("utf-8", "ignore") for a, b in ((low, start[word]), (end[word], high))]
        if is_quoted(*around):
            counts[row, 2] += 1
            continue
        counts[row, 0 if kind[word] == EXACT else 1] += 1
        if kind[word] == EXACT:
            last = [x for x in last if x >= low] + [int(start[word])]
            counts[row, 3] = max(counts[row, 3], len(last))
    return np.log1p(counts)


def learn_terms(sample: DataFrame, most: int = MOST_TERMS) -> list[bytes]:
    """Terms in at least three toxic documents and ten times as likely there
    as in others, those in most documents first."""
    def count(batches):
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label")):
                seen[label.as_py()].update({w for w in _WORD.findall(text.as_py().encode().lower()) if len(w) >= 4})
        for label, words in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array([label] * len(words), pa.int32()),
                                              pa.array(list(words.values()), pa.int64())], names=["term", "label", "documents"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return []
    toxic, clean = (F.sum(F.when(F.col("label") == i, F.col("documents")).otherwise(0)) for i in (1, 0))
    terms = (sample.mapInArrow(count, "term binary, label int, documents long").groupBy("term")
             .agg(toxic.alias("toxic"), clean.alias("clean")).where("toxic >= 3")
             .where(F.col("toxic") / sizes[1] >= 10 * (F.col("clean") + 0.5) / sizes[0])
             .orderBy(F.desc("toxic"), "term").limit(most))
    return [bytes(r["term"]) for r in terms.collect()]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic model, the last for the constant (Newton steps)."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   key_column: str | None = None) -> DataFrame:
    """The id (or ``key_column``) and ``toxic_score`` (0 to 1) of every row of
    ``docs``.

    Learns from the rows of ``labels`` that are not held out. A null or empty
    text has no hits and the score of such documents. Without labelled
    documents of both kinds every score is 0. Repeated rows score alike.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    key, text = key_column or id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text")
    texts = docs.select(F.col(key).alias("id"), text)
    sample = scratch.store(training_sample(docs.select(F.col(id_column).alias("doc_id"), text), labels, "toxic"))
    terms = learn_terms(sample)
    if not terms:
        return texts.select(F.col("id").alias(key), F.lit(0.0).alias("toxic_score"))
    context = docs.sparkSession.sparkContext
    automaton = context.broadcast(TermAutomaton(terms))

    def features(batches):
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(term_features(batch.column("text"), automaton.value).tolist(), pa.list_(pa.float64())),
                                              batch.column("label")], names=["features", "label"])

    rows = sample.mapInArrow(features, "features array<double>, label int").collect()
    weights = fit_logistic(np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows], dtype=float))

    def score(batches):
        for batch in pieces(batches, "text"):
            found = term_features(batch.column("text"), automaton.value) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(found, -30, 30))))],
                                             names=["id", "toxic_score"])

    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, toxic_score double").withColumnRenamed("id", key)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its score; toxic from 0.5."""
    scored = score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below 0.5."""
    scratch = Scratch(spark, "toxic-documents")
    scored = score_toxicity(docs.select("doc_id", "text", document_key().alias("doc")), read_table(spark, source_dir, "labels"),
                            key_column="doc")
    return documents_except(docs, scratch.store(scored.where("toxic_score >= 0.5").select("doc").distinct()))
