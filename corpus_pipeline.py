"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it wrote. A run that stopped goes on after
its last finished stage if it is started again with the same ``work_dir``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from voltstar.llm.decontamination import without_benchmark_items
from voltstar.llm.line_dedup import keep_first_copy_of_lines
from voltstar.llm.mixing import mixed_documents
from voltstar.llm.set_join import keep_one_of_each_class
from voltstar.llm.toxicity import without_toxic_documents
from voltstar.session import scratch_path
from voltstar.sources.scratch import remove_own
from voltstar.sources.storage import path_exists
from voltstar.sources.tables import read_table

STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", keep_first_copy_of_lines),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", without_benchmark_items),
    ("source mix", mixed_documents),
]


def _result_of(spark: SparkSession, work_dir: str, stage: int) -> tuple[str, bool]:
    """Where the stage's result is, or can be written, and whether it is whole."""
    for attempt in count():
        path = f"{work_dir.rstrip('/')}/stage-{stage}-{attempt}"
        whole = path_exists(spark, f"{path}/_SUCCESS")
        if whole or not path_exists(spark, path):
            return path, whole


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """The training mix of the ``documents`` table in ``sf_dir``.

    Texts may be null or empty, ids and rows may repeat, and further columns
    pass through; every stage says what it does with them. A table without rows
    gives an empty mix. The result of a stage is removed once the next one is
    stored, unless an earlier run wrote it.
    """
    work_dir = work_dir or scratch_path(spark, "corpus")
    finished = [n for n in range(len(STAGES)) if _result_of(spark, work_dir, n)[1]]
    done = max(finished, default=-1)
    docs = spark.read.parquet(_result_of(spark, work_dir, done)[0]) if finished else read_table(spark, sf_dir, "documents")
    before = None
    for number, (_, stage) in list(enumerate(STAGES))[done + 1:]:
        path, _ = _result_of(spark, work_dir, number)
        rows = stage(spark, docs, sf_dir)
        rows.write.parquet(path)
        docs = spark.read.schema(rows.schema).parquet(path)
        if before:
            remove_own(spark, before)
        before = path
    return docs
