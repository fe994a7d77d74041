"""Tests for corpus queries against SQL and tokenizer libraries, plus end-to-end pipeline tests."""

import hashlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_same_rows, make_df, read_table_rows, to_sorted_tuples
from tests.llm import test_jaccard_join, test_suffix_dedup
from tests.llm.corpora import collect_by_doc_id, generate_text
from vigilog.llm import queries, queries_sql
from vigilog.llm.pretokens import get_vocabulary_path
from vigilog.sources.tables import save, table_path


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS_SQL),
        (queries.repeated_strings, queries_sql.REPEATED_SUBSTRINGS_SQL),
    ],
    ids=["jaccard_components", "repeated_strings"],
)
def test_queries_match_reference_sql(spark, tiny_dir, query, statement):
    result = query(spark, tiny_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tiny_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_token_queries_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE))
    token_counts = collect_by_doc_id(queries.document_token_counts(spark, data_dir))
    encoded = collect_by_doc_id(queries.bpe_round_trip(spark, data_dir))
    for row in read_table_rows(data_dir, "documents"):
        ids = tokenizer.encode(row["text"]).ids
        data = row["text"].encode()
        assert token_counts[row["doc_id"]][1:4] == (len(data), len(ids), len(ids) > 512)
        assert encoded[row["doc_id"]][1:] == (
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(data),
        )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tiny_dir, tmp_path):
    result = collect_by_doc_id(corpus_pipeline.run(spark, tiny_dir, str(tmp_path)))
    filtered, deduped, trimmed, decontaminated = (
        {
            row["doc_id"]: row["text"]
            for row in pq.read_table(tmp_path / name).to_pylist()
        }
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(filtered) == set(
        collect_by_doc_id(queries.document_quality(spark, tiny_dir).where("keep"))
    )

    ids = sorted(filtered)
    components = test_jaccard_join.brute_force_jaccard_join(
        [filtered[doc_id] for doc_id in ids], 5, 80
    )
    assert deduped == {
        ids[first_index]: filtered[ids[first_index]] for _, first_index, _ in components
    }
    remaining = test_suffix_dedup.brute_force_dedup(deduped, 100)
    assert trimmed == {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, _, kept_bytes in remaining
        if kept_bytes
    }

    benchmark_items = [row["text"] for row in read_table_rows(tiny_dir, "benchmark")]
    assert decontaminated == {
        n: trimmed[n]
        for n in trimmed
        if not any(item in filtered[n] for item in benchmark_items)
    }
    assert len(decontaminated) < len(deduped) < len(filtered)
    digests = {doc_id: row.decoded_sha256 for doc_id, row in result.items()}
    assert digests == {
        doc_id: sha256(text.encode()) for doc_id, text in decontaminated.items()
    }


def test_drops_contaminated_document_even_if_dedup_removed_benchmark_item(
    spark, tmp_path
):
    item = generate_text(1, 40, "qab")
    quote = generate_text(2, 40, "qac")
    base_dir = str(tmp_path)
    texts = [
        f"{generate_text(n, 30)} {text} {generate_text(n + 9, 30)}"
        for n, text in enumerate([item, quote] * 2)
    ]
    rows = [(n, text, "qaa", None, len(text)) for n, text in enumerate(texts)]
    save(
        make_df(spark, queries.TABLES["benchmark"], [(0, item)]),
        table_path(base_dir, "benchmark"),
    )
    docs = save(
        make_df(spark, queries.TABLES["documents"], rows),
        table_path(base_dir, "documents"),
    )

    trimmed = save(
        corpus_pipeline.cut_repeated_strings(spark, docs, base_dir), f"{base_dir}/cut"
    )
    assert [row.doc_id for row in trimmed.collect() if item in row.text] == [0]
    decontaminated = corpus_pipeline.drop_benchmark_leaks(spark, trimmed, base_dir)
    assert to_sorted_tuples(decontaminated, "doc_id") == [(1,), (3,)]
