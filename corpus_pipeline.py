"""Turn the ``documents`` table into token files, stage by stage.

Each stage takes (spark, docs, folder of the tables) and works on all rows that
the stage before it kept. All but the last return the columns of ``documents``
as they came, whatever further columns there are and whatever their names. Rows
without text count as empty texts, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.contamination import find_contamination
from contrail.llm.jaccard import keep_one_of_each
from contrail.llm.mixture import mix
from contrail.llm.quality import quality_network, score_quality
from contrail.llm.tables import file_order, shared_folder, staged, temporary
from contrail.llm.token_files import read_tokens, tokenizer_file, write_tokens


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` for which ``condition`` holds on the columns that ``judge`` appends.

    Columns but the text are numbered meanwhile, so that none has the name of a new one.
    """
    numbered = docs.toDF(*(c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)))
    return judge(numbered).where(condition).select(numbered.columns).toDF(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network finds more likely bad than good."""
    network = quality_network(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _kept(docs, lambda rows: score_quality(rows, network), "score >= 0.5")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least a twentieth of their words from the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _kept(docs, lambda rows: find_contamination(rows, benchmark), "not contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in training order."""
    return mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus, read from files, as token files in the order of its rows, and return their document index."""
    path = shared_folder(docs, "corpus-tokens")
    write_tokens(docs, tokenizer_file(), path, order=file_order())
    return read_tokens(spark, path)


STAGES = [
    ("quality", keep_good_texts),
    ("similar_texts", keep_one_of_similar),
    ("benchmark", drop_benchmark_texts),
    ("mixture", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again before the next stage, and a stage's own tables are deleted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        with temporary(spark) as keep:
            docs = keep(staged(stage(spark, docs, data_dir), f"corpus-{name}"))
    return STAGES[-1][1](spark, docs, data_dir)
