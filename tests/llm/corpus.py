"""Synthetic text and DataFrames for testing the corpus operators."""

import random

from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key row size words lines kept fingerprint first position positions target place start host path verdict "
    "zone blocks payload digest matches labels score conv link json _whole a.`b"
).split()

SYLLABLES = "ba ke di mo lu na re si to vu ché ß ño".split()


def generate_prose(seed, n_words):
    """Generate lines of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word(index):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(["the", "of", "and"]) if index % 4 == 3 else synthetic_word

    return "".join(
        generate_word(i) + ("\n" if i % 23 == 22 else " ") for i in range(n_words)
    ).rstrip()


def table(spark, schema, rows):
    """Create a DataFrame of up to three partitions, with extra columns that collide with operator column names."""
    rows = create_df(spark, schema, rows)
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in rows.columns
    ]
    return rows.coalesce(3).select("*", *extra_columns)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    return table(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])
