"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated when its
target exceeds its size. A document finishes at a virtual time: the words its
source has sent by then, divided by the source's target. In the order of these
times the sources advance in proportion to their targets at every point, and
the total budget is used up at time 1, where the mix is cut.

The words sent before a document come from two sums: over whole buckets of the
shuffled order, and inside the document's own bucket. So no task needs to see
a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.operators.relations import bounded_broadcast
from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

#: Buckets of each source's shuffled order.
BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(ends, F.lit(1), F.greatest(count, F.lit(1)).cast("int")), "")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``. ``sizes`` has one row per
    source. The targets share the total size by weight; none exceeds
    ``most_repeats`` times its source, and the excess goes to the others."""
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    # The sources reach their limits in the order of limit over weight.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limited = Window.orderBy("limit_at", F.col("source").asc_nulls_last())
    earlier = limited.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(F.lit(0))
    shares = (sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
              .withColumn("limit_at", most_repeats * F.col("source_size") / F.col("weight"))
              .withColumn("spent", F.coalesce(F.sum(most_repeats * F.col("source_size")).over(earlier), F.lit(0)))
              .withColumn("left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
              .withColumn("rate", (F.sum("source_size").over(everything) - F.col("spent")) / F.col("left")))
    # The common rate is that of the first source which stays below its limit.
    common = F.min(F.when(F.col("rate") <= F.col("limit_at"), F.struct("limit_at", "rate"))).over(everything)["rate"]
    return shares.select("source", "source_size", F.least(
        F.coalesce(common, F.col("limit_at")) * F.col("weight"), most_repeats * F.col("source_size").cast("double")).alias("target"))


def queue_documents(sized: DataFrame, source_column: str = "source", id_column: str = "doc_id",
                    weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """``doc`` (the whole row of ``sized``), ``size``, ``source_size``,
    ``target``, ``before`` (words of its source sent before it in the first
    pass), and ``taken``, the words of it in the mix, repeats counted.

    ``sized`` has a column ``size``. Sources are weighted in the order of
    their names, null last, by ``weights`` over and over. A null or empty text
    has size 0 and gives nothing. The last document of a source is cut, so a
    source gives its target to the word. Ties and repeated rows are ordered by
    size, so reruns agree. An empty table gives an empty result.
    """
    scratch = Scratch(sized.sparkSession, "mixing")
    place = F.xxhash64(F.lit(seed), id_column)
    rows = sized.select(F.struct("*").alias("doc"), F.col(source_column).alias("source"), F.col(id_column).alias("id"),
                        F.col("size"), place.alias("place"), F.floor(place / (2.0 ** 64 / BUCKETS)).cast("int").alias("bucket"))
    buckets = scratch.store(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.store(
        buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select(F.col("b.source").alias("of_source"), F.col("bucket").alias("of_bucket"), "start", "source_size", "target"))
    inside = (Window.partitionBy("source", "bucket").orderBy("place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
              .join(bounded_broadcast(starts, starts.count()),
                    F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
              .withColumn("before", F.col("start") + F.col("inside")))
    taken = sum((taken_in_pass(i) for i in range(most_repeats)), F.lit(0).cast("long"))
    return placed.select("doc", "size", "source_size", "target", "before", taken.alias("taken"))


def taken_in_pass(i: int | Column) -> Column:
    """Words of a document sent before virtual time 1 in pass ``i``."""
    start = F.col("source_size") * i + F.col("before")
    return F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start)).cast("long")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its words the mix takes, with the size and
    the target of its source."""
    sized = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return queue_documents(sized).select("doc.doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mix in the order in which to train on it: one row per use of a
    document, with ``pass`` (0 for its first use) and ``finish``, its virtual
    time. The text of each source's last document is cut at its target, and
    ``n_chars`` is counted anew. Null and empty texts give nothing; ties and
    repeated rows are ordered as in the queue. Columns of ``docs`` with the
    names of the new ones give way to them."""
    queued = queue_documents(docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size")))
    row = F.col("doc.row")
    uses = (queued.where("taken > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(2))))
            .withColumn("words", taken_in_pass(F.col("pass"))).where("words > 0"))
    text = F.when(F.col("words") < F.col("size"), first_words(row["text"], F.col("words"))).otherwise(row["text"])
    finish = (F.col("source_size") * F.col("pass") + F.col("before") + F.col("words")) / F.col("target")
    kept = [c for c in docs.columns if c not in ("pass", "words", "finish")]
    anew = {"text": text, "n_chars": F.when(F.col("words") < F.col("size"), F.length(text)).otherwise(F.length(row["text"])).cast("long")}
    return uses.select(*[anew.get(c, row.getField(c)).alias(c) for c in kept],
                       "pass", "words", finish.alias("finish")).orderBy("finish", "doc_id")
