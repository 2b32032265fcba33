"""End-to-end pipeline tests on a synthetic corpus, and query checks against reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm import plain_sql, queries
from cupel.llm.main_text import extract_main_text
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.packing import pack_documents
from cupel.llm.tokenizing import resolve_tokenizer_path
from cupel.llm.warc import read_warc, write_warc
from cupel.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_same_table, to_multiset, frame

BENCHMARK_ITEM = generate_prose(500, 40)
CLEAN_TEXTS = [generate_prose(n) for n in range(20)]
EMAIL_ADDRESS = "made.up@example.org"
REJECTED_TEXTS_BY_STAGE = {
    "quality_rules": [generate_prose(100).upper(), "again and " * 50, *EDGE_CASE_TEXTS],
    "near_dedup": [CLEAN_TEXTS[0], CLEAN_TEXTS[0], f"{CLEAN_TEXTS[1]} And so on."],
    "decontamination": [f"{generate_prose(101)} {BENCHMARK_ITEM}"],
}
TEXTS = [
    *CLEAN_TEXTS,
    f"{generate_prose(102)} Mary Torvane, {EMAIL_ADDRESS}",
    *sum(REJECTED_TEXTS_BY_STAGE.values(), []),
]


def write_corpus(data_dir: Path, texts: list[str | None]) -> str:
    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(texts, pa.string())
    nulls = pa.nulls(len(texts), pa.string())
    char_counts = pc.utf8_length(texts).cast(pa.int64())
    tables = {
        "documents": dict(
            doc_id=ids, text=texts, lang=nulls, source=nulls, n_chars=char_counts
        ),
        "pages": {"page_id": ids, "url": nulls, "html": texts},
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS)


def test_each_stage_removes_only_targeted_content(spark, made_up_dir):
    docs_df = with_conflicting_columns(
        queries.read_table(spark, made_up_dir, "documents"), "entities"
    )
    expected_dtypes = docs_df.dtypes
    expected_count = len(TEXTS)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, made_up_dir))
        expected_count -= len(REJECTED_TEXTS_BY_STAGE.get(name, []))
        assert (docs_df.dtypes, docs_df.count()) == (
            expected_dtypes,
            expected_count,
        ), name

    *clean_rows, redacted_row = docs_df.orderBy("doc_id").collect()
    assert [
        row.text for row in clean_rows
    ] == CLEAN_TEXTS and redacted_row.n_chars == len(redacted_row.text)
    assert EMAIL_ADDRESS not in redacted_row.text and "Torvane" not in redacted_row.text

    pieces_df = (
        packing_stage(spark, docs_df, made_up_dir)
        .where(f"doc_id = {redacted_row.doc_id}")
        .orderBy("piece")
    )
    token_ids = np.frombuffer(
        b"".join(row.token_ids for row in pieces_df.collect()), "<u4"
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    assert tokenizer.decode(token_ids[:-1].tolist()) == redacted_row.text


@pytest.mark.parametrize(("texts", "kept"), [(TEXTS, len(CLEAN_TEXTS) + 1), ([], 0)])
def test_run_packs_documents_that_pass_all_stages(spark, tmp_path, texts, kept):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts))
    assert {row.doc_id for row in pieces_df.collect()} == set(range(kept))


def test_main_writes_assembled_sequences(spark, made_up_dir, tmp_path):
    corpus_pipeline.main([made_up_dir, str(tmp_path / "sequences")])
    sequences = pq.read_table(tmp_path / "sequences")["token_ids"].to_pylist()
    token_ids = np.frombuffer(b"".join(sequences), "<u4")
    assert max(map(len, sequences)) <= 4 * 1024
    assert (
        np.count_nonzero(token_ids == queries.END_OF_DOCUMENT_ID)
        == len(CLEAN_TEXTS) + 1
    )


def test_operators_chain_from_warc_input_with_string_ids(spark, tmp_path):
    pages = [
        (n, "http://site.test/", f"<nav>{n}</nav><p>{CLEAN_TEXTS[n % 2]}")
        for n in range(6)
    ]
    write_warc(
        frame(spark, pages, "page_id long, url string, html string"), str(tmp_path)
    )
    records_df = read_warc(spark, str(tmp_path))
    pages = records_df.selectExpr("record_id AS doc_id", "string(payload) AS html")
    docs_df = materialize(drop_near_duplicates(extract_main_text(pages).drop("html")))
    assert to_multiset(docs_df.select("text")) == {
        (CLEAN_TEXTS[0],): 1,
        (CLEAN_TEXTS[1],): 1,
    }
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(queries.TRAINING_TOKENIZER), end_id=50256
    )
    assert to_multiset(pieces_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


@pytest.mark.parametrize("tables", ["given_dir", "made_up_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, plain_sql.ARCHIVED_PAGES),
        (queries.duplicate_groups, plain_sql.DUPLICATE_GROUPS),
    ],
    ids=["archived_pages", "duplicate_groups"],
)
def test_query_matches_reference_sql(request, spark, query, statement, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)
