"""Word-by-word translation of payloads into English using a multilingual glossary.

This is a reading aid rather than full machine translation: word order is preserved, and words
missing from the glossary are left unchanged. The benefit is that payloads never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.relational.columns import compute_once
from vigilog.relational.lookup import LookupTable

ENGLISH = "en"

_WORD_PATTERN = r"\p{L}++"


def translate_payloads(df: DataFrame, glossary: DataFrame) -> DataFrame:
    """Detect each payload's language and translate its words (letter sequences) into English.

    ``df`` must have a unique ``row_id``. ``glossary`` has ``entry_id``, ``word``, ``language`` and
    ``english``; entries without a translation are ignored. Lookups prefer the payload's language
    and fall back to any language, with ties broken by lowest ``entry_id``. Adds these columns:

    - ``payload_language``: the language matching the most words, with ties broken alphabetically.
    - ``translation_status``: ``translated``, ``partial`` or ``failed`` if all, some or none of the
      words have an entry, or ``no_text`` if there are no words.
    - ``payload_english``: the payload with non-English words translated and all other text
      preserved; null if no word has an entry.
    - ``translated_share``: the fraction of words that have an entry.
    """
    words, entries, selected, language = map(
        F.col, ("_words", "_entries", "_chosen", "_language")
    )
    tokenized = compute_once(
        df, _words=F.regexp_extract_all("payload", F.lit(_WORD_PATTERN), 0)
    )
    lowercase_words = F.transform(words, lambda word: F.lower(word))
    with_entries = _build_translation_lookup(glossary).attach_each(
        tokenized, "word", lowercase_words, "_entries", "row_id"
    )
    with_language = compute_once(with_entries, _language=_detect_language(entries))
    translations = F.transform(
        entries, lambda entry: _select_translation(entry["meanings"], language)
    )

    def translate_word(word: Column, translation: Column) -> Column:
        return F.when(
            translation["language"] != ENGLISH, translation["english"]
        ).otherwise(word)

    separators = F.split("payload", _WORD_PATTERN)
    english_words = F.zip_with(words, selected, translate_word)
    segments = F.zip_with(
        separators, english_words, lambda sep, word: F.concat_ws("", sep, word)
    )
    coverage = F.try_divide(
        F.array_size(F.array_compact(selected)), F.array_size(words)
    )
    status = (
        F.when(coverage == 1, "translated")
        .when(coverage > 0, "partial")
        .when(coverage == 0, "failed")
    )
    return compute_once(with_language, _chosen=translations).select(
        *df.columns,
        language.alias("payload_language"),
        status.otherwise("no_text").alias("translation_status"),
        F.when(language.isNotNull(), F.array_join(segments, "")).alias(
            "payload_english"
        ),
        coverage.alias("translated_share"),
    )


def _build_translation_lookup(glossary: DataFrame) -> LookupTable:
    """Map each ``word`` to its lowest-ID entry per language, sorted by ``entry_id``."""
    valid_entries = glossary.where(F.col("english") != "").dropna(
        subset=["word", "language"]
    )
    deduplicated = valid_entries.groupBy("word", "language").agg(
        F.min(F.struct("entry_id", "language", "english")).alias("entry")
    )
    sorted_entries = F.sort_array(F.collect_list("entry"))
    return LookupTable.stored(
        deduplicated.groupBy("word").agg(sorted_entries.alias("meanings"))
    )


def _select_translation(translations: Column, language: Column) -> Column:
    language_matches = F.filter(
        translations, lambda entry: entry["language"] == language
    )
    return F.coalesce(F.get(language_matches, 0), F.get(translations, 0))


def _detect_language(entries: Column) -> Column:
    def select_most_frequent(votes: Column) -> Column:
        def sort_key(language: Column) -> Column:
            return F.struct(
                F.size(F.array_remove(votes, language)), language.alias("language")
            )

        return F.array_min(F.transform(F.array_distinct(votes), sort_key))["language"]

    votes = F.flatten(
        F.transform(F.array_compact(entries), lambda e: e["meanings"]["language"])
    )
    return F.transform(F.array(votes), select_most_frequent)[0]
