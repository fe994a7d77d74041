"""Test every operator and stage on empty tables, nulls, duplicates and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from vigilog.llm import bpe, merge_queue, queries, token_counts
from vigilog.llm.decontamination import find_benchmark_leaks
from vigilog.llm.fingerprints import fingerprint_documents, fingerprint_neighbours
from vigilog.llm.jaccard_join import link_similar_documents
from vigilog.llm.language_id import fit_language_model, identify_language
from vigilog.llm.paragraph_dedup import remove_repeated_paragraphs
from vigilog.llm.pretokens import get_vocabulary_path
from vigilog.llm.quality import classify_quality
from vigilog.llm.suffix_dedup import remove_repeated_strings
from vigilog.llm.toxicity import fit_toxicity_model, score_toxicity

DUPLICATED_TEXT = generate_text(1, 120)
ROWS = [
    *(
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)
    ),
    *[(5, DUPLICATED_TEXT, "qaa", "web", 1)] * 3,
    (5, generate_text(2, 90), "qaa", "web", 2),
    (None, DUPLICATED_TEXT, "qaa", None, 3),
    (None, None, None, None, None),
    (6, generate_text(3, 25_000), "qaa", "book", 4),
]
# Column names that the operators use internally or that require quoting.
EXTRA_COLUMNS = "row block weight label shard digest start key place slice passed_2 _salt a.b".split()


def make_labelled_df(docs, label):
    return docs.select("text", label.alias("label"))


OPERATORS = {
    "kept_text": remove_repeated_paragraphs,
    "kept_bytes": remove_repeated_strings,
    "is_first": link_similar_documents,
    "keep": lambda docs: classify_quality(docs, F.col("n_chars") > 1, F.col("lang")),
    "marks": fingerprint_documents,
    "next_marks": fingerprint_neighbours,
    "contaminated": lambda docs: find_benchmark_leaks(
        docs, docs.where("n_chars < 3").selectExpr("doc_id AS item_id", "text")
    ),
    "lang_pred": lambda docs: identify_language(
        docs, fit_language_model(make_labelled_df(docs, F.col("lang")))
    ),
    "score": lambda docs: score_toxicity(
        docs, fit_toxicity_model(make_labelled_df(docs, F.col("n_chars") % 2))
    ),
    "token_ids": lambda docs: bpe.encode(
        docs, bpe.read_ranks(get_vocabulary_path(queries.RANK_FILE))
    ),
    "decoded_text": lambda docs: merge_queue.encode_and_decode_texts(
        docs, merge_queue.MergeTable.read(get_vocabulary_path(queries.TOKENIZER_FILE))
    ),
    "prefix_tokens": lambda docs: token_counts.count_prefix_tokens(
        docs, token_counts.Vocabulary.read(get_vocabulary_path(queries.TOKENIZER_FILE))
    ),
}


def table(spark, rows, *conflicting_columns):
    docs = make_df(spark, queries.TABLES["documents"], rows).coalesce(2)
    extra_columns = {
        name: F.lit(f"own {name}") for name in (*EXTRA_COLUMNS, *conflicting_columns)
    }
    extra_columns |= {"untyped": F.lit(None), "seen": F.timestamp_seconds(F.lit(9))}
    return docs.withColumns(extra_columns)


@pytest.mark.parametrize("result", OPERATORS)
def test_operators_preserve_input_rows_and_columns(spark, result):
    docs = table(spark, ROWS, result.upper())
    passthrough_df = docs.drop(result)
    output_df = OPERATORS[result](docs)
    assert output_df.columns[: len(passthrough_df.columns)] == passthrough_df.columns
    assert [name.lower() for name in output_df.columns].count(result) == 1
    rows = output_df.collect()
    assert Counter(row[: len(passthrough_df.columns)] for row in rows) == Counter(
        to_sorted_tuples(passthrough_df)
    )

    if result in ("kept_text", "kept_bytes", "is_first"):
        assert [
            row.doc_id for row in rows if row.text == DUPLICATED_TEXT and row[result]
        ] == [5]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["empty", "null"]
)
@pytest.mark.parametrize("result", OPERATORS)
def test_operators_handle_empty_input_and_null_text(spark, result, rows):
    assert len(OPERATORS[result](table(spark, rows)).select(result).collect()) == len(
        rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tiny_dir, name, stage):
    docs = table(
        spark, ROWS, "keep", "is_first", "kept_text", "contaminated", "token_ids"
    )
    output_df = stage(spark, docs, tiny_dir)
    rows = output_df.collect()
    assert stage(spark, table(spark, []), tiny_dir).collect() == []
    if name == "tokens":
        assert len(rows) == len(ROWS) and sum(row.n_tokens == 0 for row in rows) == 3
        return

    assert output_df.dtypes == docs.dtypes[: len(corpus_pipeline.COLUMNS)]
    assert sum(not row.text for row in rows) == (0 if name == "quality" else 3)
    is_dedup_stage = name in ("near_duplicates", "repeated_strings")
    assert sum(row.text == DUPLICATED_TEXT for row in rows) == (
        1 if is_dedup_stage else 4
    )
