"""Tests for glossary-based translation, using synthetic payloads and hand-computed results."""

import re

from tests.helpers import (
    make_df,
    make_attack_log,
    get_physical_plan,
    to_sorted_tuples,
    write_tables,
)
from vigilog import schemas
from vigilog.operators.translation import translate_payloads
from vigilog.queries import packets
from vigilog.sources.tables import load, table_path

GLOSSARY = [
    (1, "rosa", "la", ""),
    (2, "rosa", "la", "rose"),
    (3, "rosa", "la", "pink"),
    (4, "ad", "la", "to"),
    (5, "aquam", "la", "the water"),
    (6, "nihil", "la", None),
    (7, "rosa", "qaa", "dew"),
    (8, "щука", "qaa", r"$1 \pike"),
    (9, "ad", "en", "advert"),
    (10, "the", "en", "the"),
    (11, "get", "la", "never"),
]
CASES = [
    ("Rosa ad aquam.", "la", "translated", "rose to the water.", 1.0),
    (
        '  (rosa)\r\n"ad", nihil novum!',
        "la",
        "partial",
        '  (rose)\r\n"to", nihil novum!',
        0.5,
    ),
    ("rosa 8509ad3dcc /aD65", "la", "partial", "rose 8509to3dcc /to65", 0.75),
    ("Щука rosa", "qaa", "translated", r"$1 \pike dew", 1.0),
    ("ad aquam rosa щука", "la", "translated", r"to the water rose $1 \pike", 1.0),
    ("The ad was long", "en", "partial", "The ad was long", 0.5),
    ("THE the rosa", "en", "translated", "THE the rose", 1.0),
    ("ad", "en", "translated", "ad", 1.0),
    ("nihil", None, "failed", None, 0.0),
    ("xa ye zi rosa", "la", "partial", "xa ye zi rose", 0.25),
    (
        "GET /rosa HTTP/1.1\r\nHost: ad",
        "la",
        "partial",
        "never /rose HTTP/1.1\r\nHost: to",
        0.6,
    ),
    ("12 -- 3", None, "no_text", None, None),
    ("", None, "no_text", None, None),
    (None, None, "no_text", None, None),
    ("ad rosa " * 20_000, "la", "translated", "to rose " * 20_000, 1.0),
]


def test_translates_each_word_with_best_glossary_match(spark, either_join):
    log_df = make_attack_log(spark, [{"payload": case[0]} for case in CASES]).select(
        "row_id", "payload"
    )
    rows = sorted(
        translate_payloads(log_df, make_df(spark, schemas.GLOSSARY, GLOSSARY)).collect()
    )
    assert [row[1:] for row in rows] == CASES


def test_small_glossary_plan_has_no_shuffle_or_python_udf(spark, tiny_dir):
    tables = (load(spark, tiny_dir, name) for name in ("attack_log", "glossary"))
    plan = get_physical_plan(translate_payloads(*tables))
    assert not re.search(r"\bExchange |NestedLoop|Cartesian|Python", plan)


def test_new_glossary_overwrites_saved_translations(spark, tiny_dir, tmp_path):
    result_df = packets.payload_translation(spark, tiny_dir, tables=str(tmp_path))
    avg_share, n_translated = result_df.selectExpr(
        "avg(translated_share)", "count_if(translation_status = 'translated')"
    ).first()
    assert avg_share > 0.7 and n_translated > 100

    empty_glossary_path = table_path(write_tables(tmp_path / "empty"), "glossary")
    packets.payload_translation(
        spark, tiny_dir, glossary=empty_glossary_path, tables=str(tmp_path)
    )
    saved_df = spark.read.parquet(str(tmp_path / "translated_audit"))
    assert set(to_sorted_tuples(saved_df, "payload_language")) == {(None,)}
