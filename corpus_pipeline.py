"""From raw documents to shuffled training shards.

Each stage takes (spark, documents, source folder) and works on all that the one before
kept.  Its result is written to the shared folder and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kasbook.functions.frames import saved
from kasbook.llm.decontamination import drop_contaminated
from kasbook.llm.mixing import mixed_documents
from kasbook.llm.near_duplicates import drop_near_duplicates
from kasbook.llm.quality import good_documents
from kasbook.llm.sharding import add_shards
from kasbook.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that their sources reach the target weights; none is lost."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and slot in the global shuffle."""
    return add_shards(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
