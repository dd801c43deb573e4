from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from quayside.llm.token_files import TokenFileReader
from quayside.storage.scratch import materialize
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import create_documents_df, generate_prose

BENCHMARK_TEXT = generate_prose("item", 30)


def write_benchmark(spark, data_dir):
    create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_TEXT), (None, None)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def read_stored_ids(docs_df):
    files = sorted(Path(urlparse(uri).path) for uri in docs_df.inputFiles())
    return [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]


def test_stage_outputs_propagate_to_token_files(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    clean = [
        (i, generate_prose(i, 60), "en", ["scarce", "bulk", "bulk", None][i % 4])
        for i in range(40)
    ]
    clean += [
        (None, generate_prose("no id", 60), None, None),
        (40, generate_prose("long", 30_000), "en", "bulk"),
    ]
    contaminated = [(50, f"{generate_prose(50, 500)} {BENCHMARK_TEXT}", "en", "bulk")]
    duplicates = [clean[0], (60, clean[1][1].replace(" ", "  "), "en", "scarce")]
    low_quality = [
        (70, None),
        (71, ""),
        (72, "buy now " * 50),
        (73, generate_prose(73, 60).replace(" ", "### ")),
    ]

    docs_df, ids_by_stage = (
        create_documents_df(spark, clean + contaminated + duplicates + low_quality),
        [],
    )
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        ids_by_stage.append(read_stored_ids(docs_df))

    for actual_ids, expected_docs in zip(
        ids_by_stage, [clean + contaminated + duplicates, clean + contaminated, clean]
    ):
        assert to_multiset([(doc_id,) for doc_id in actual_ids]) == to_multiset(
            [doc[:1] for doc in expected_docs]
        )
    mixed_ids = ids_by_stage[3]
    assert (
        set(mixed_ids) <= set(ids_by_stage[2])
        and max(map(mixed_ids.count, mixed_ids)) == 3
    )
    assert [row.doc_id for row in docs_df.orderBy("start").collect()] == mixed_ids


def test_empty_corpus_produces_empty_output(spark, tmp_path, folder):
    write_benchmark(spark, tmp_path)
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path), folder / "tokens")
    assert TokenFileReader(folder / "tokens").index().isEmpty()
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )


def test_unmaterialized_rows_are_encoded_in_doc_id_order(spark):
    encoded_df = corpus_pipeline.encode(
        spark, create_documents_df(spark, [(2, None), (1, ""), (1, "")]), ""
    )
    assert to_multiset(encoded_df.select("doc_id", "start", "n_tokens")) == to_multiset(
        [(1, 0, 1), (1, 1, 1), (2, 2, 1)]
    )
