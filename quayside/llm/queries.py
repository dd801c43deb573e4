"""Predefined corpus jobs over a folder of Parquet tables; each takes (spark, data_dir) and returns a DataFrame.

The `sql` folder holds DuckDB reference queries for some of the jobs; the tests compare their results.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import UTC, datetime
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, asc_nulls_last, crc32, size

from quayside.errors import QuaysideError
from quayside.llm import warc
from quayside.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from quayside.llm.decontamination import find_contamination
from quayside.llm.extraction import extract_main_text
from quayside.llm.licenses import format_match_labels, scan_licenses
from quayside.llm.quality import evaluate_quality
from quayside.llm.simhash import group_near_duplicates
from quayside.llm.token_files import write_token_files
from quayside.llm.url_filter import ALLOW, BLOCK, evaluate_urls
from quayside.queries.inputs import read_table, read_tables
from quayside.session import create_small_df
from quayside.storage.folders import Folder
from quayside.storage.scratch import scratch_folder

URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)

# Assigned to sources round-robin. Their average weights over training are 5, 2 and 1: bulk sources
# are downweighted in the second half, and scarce sources are upweighted towards the end.
SCHEDULES = ([6.0, 6.0, 2.0], [2.0], [0.5, 0.5, 2.5])

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Phrases whose exact matches are counted in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def get_expected_sql(job_name: str) -> str:
    """Return the reference SQL that produces a job's expected result."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains at least 80% of the item."""
    return find_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing markup and boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its group's thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, ordered by its first position."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, *SCHEDULES))
    position_bounds = {
        "first_position": array_min("positions"),
        "last_position": array_max("positions"),
    }
    return (
        plan.withColumns(position_bounds)
        .drop("positions")
        .orderBy(asc_nulls_last("first_position"), "doc_id")
    )


def encode_and_read_back(
    docs: DataFrame,
    order: Sequence[Column] = (),
    output: Folder | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum.

    `output` defaults to a scratch folder, and `tokenizer_dir` to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = output or scratch_folder(docs.sparkSession, "tokens")
    token_files = write_token_files(
        docs, folder, tokenizer_path, EOS_TOKEN_ID, order, by_word=True
    )
    return token_files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in doc_id order, then read them back and compute checksums."""
    return encode_and_read_back(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, normalise the files, and read them back through the sidecar indexes."""
    base_dir = scratch_folder(spark, "archives")
    raw_dir = base_dir / "whole"
    normalized_dir = base_dir / "split"
    # Use a low compression level because the raw archives are read only once.
    warc.write_archives(
        read_table(spark, data_dir, "pages"), raw_dir, datetime.now(UTC), level=1
    )
    corrupt_archive = (
        warc.normalise_archives(raw_dir, normalized_dir)
        .filter("error IS NOT NULL")
        .first()
    )
    if corrupt_archive:
        raise QuaysideError(
            f"{corrupt_archive.file} is damaged: {corrupt_archive.error}"
        )
    return warc.resolve_revisits(warc.read_records(normalized_dir)).drop("url")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's exact `BASE_PHRASES` matches and list all its licence labels, including fuzzy matches."""
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_match_labels(base_matches).alias("base_labels"),
        "labels",
        "score",
    )
