"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except
the last preserve the input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm.curriculum import mix_sources, assign_schedules_round_robin
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.quality import drop_low_quality
from quayside.llm.queries import SCHEDULES, encode_and_read_back
from quayside.llm.simhash import drop_near_duplicates
from quayside.queries.inputs import read_table
from quayside.storage.folders import Folder
from quayside.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Rules apply to the full text."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, in training order. Null counts as a source; rows with no words are dropped."""
    return mix_sources(docs, assign_schedules_round_robin(docs, *SCHEDULES))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: Folder | None = None
) -> DataFrame:
    """Write token files and return doc_id, start, n_tokens and ids_crc32 for each row, including duplicates.

    Rows read directly from Parquet files keep their storage order, which is the curriculum order. Otherwise
    they are sorted by doc_id. Null and empty texts produce only the end-of-document token.
    """
    return encode_and_read_back(docs, _get_output_sort_order(docs), output)


def _get_output_sort_order(docs: DataFrame) -> list[Column]:
    try:
        metadata = docs.metadataColumn("_metadata")
        # Sort by path length first, because part file numbers can exceed their zero-padded width.
        sort_cols = [
            length(metadata["file_path"]),
            metadata["file_path"],
            metadata["row_index"],
        ]
        docs.select(*sort_cols)
    except AnalysisException:
        return []
    return sort_cols


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: Folder | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch folder.

    To keep the token files, pass an empty folder as `output`.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"output": output} if stage is encode else {}
        docs = materialize(stage(spark, docs, sf_dir, **options), name)
    return docs
