"""Perplexity-based quality filtering with a Kneser-Ney model trained on trusted text.

The model is byte-level, so it needs no tokenizer and works for any script. Blocks send their n-gram
counts to hash-partitioned shards. The aggregated counts are smoothed with joins, and each shard
returns the surprisal of the n-grams each block requested. The model is never broadcast.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.arrays import (
    lengths_to_bounds,
    merge_ranges,
    bounds_to_parent_indices,
    mix64,
    spread,
)
from vigilog.llm.blocks import Block, Columns, Corpus
from vigilog.llm.exchange import REQUEST_SCHEMA, Exchange, int64_fields
from vigilog.llm.kneser_ney import N_SYMBOLS, with_smoothed_probabilities
from vigilog.llm.words import TokenizedWords
from vigilog.relational.lookup import LookupTable
from vigilog.workspace import materialize

ORDER = 5
DEFAULT_QUANTILE = 0.95
DEFAULT_SLACK = 1.5
HOLDOUT_MODULUS = 5
# Longer repeated phrases count as passages and are left to deduplication.
MAX_LOOP_WORDS = 32
# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF

# Surprisals are shuffled as fixed-point integers, which are compact and sum the same in any order.
_UNITS_PER_NAT = 1024
_POSITION_COLUMNS = ("block", "row")


def classify_quality(
    docs: DataFrame,
    trusted: Column | DataFrame,
    language: Column,
    order: int = ORDER,
    quantile: float = DEFAULT_QUANTILE,
    slack: float = DEFAULT_SLACK,
) -> DataFrame:
    """Score documents with a model trained on the ``trusted`` ones and flag which to keep.

    ``trusted`` is a predicate (null counts as false) or a DataFrame of ``doc_id``. One fifth of the
    trusted texts, selected by hash, is held out and the rest is used for training. A word or phrase
    is treated as a repetition loop from its third consecutive occurrence: those bytes are excluded
    from training and scored as uniformly random. Adds:

    - ``perplexity``: per byte, including the end-of-text marker; null for a null or empty text.
    - ``max_perplexity``: ``slack`` times the ``quantile`` of the held-out perplexities.
    - ``judged_by``: the source of the threshold. ``language`` for the document's own language,
      ``all`` if that is null or has no held-out text, and ``nothing`` if no text is held out.
    - ``keep``: false if the perplexity is null or strictly above the maximum, otherwise true.

    The package's conventions for edge-case rows and columns apply.
    """
    extra_columns = {
        "held_out": F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_MODULUS)) == 0
    }
    if isinstance(trusted, DataFrame):
        corpus = Corpus.save(docs, language=language, **extra_columns)
        ids = trusted.select("doc_id")
        positions = corpus.rows.select("doc_id", *_POSITION_COLUMNS, "held_out")
        trusted_rows = LookupTable.measured(ids).attach(
            positions, ["doc_id"], "left_semi", spread_by=["row"]
        )
    else:
        corpus = Corpus.save(docs, language=language, trusted=trusted, **extra_columns)
        trusted_rows = corpus.rows.where("trusted")
    trusted_rows = materialize(trusted_rows.select(*_POSITION_COLUMNS, "held_out"))

    exchange = Exchange.over(
        corpus, 4, int64_fields("key", "count"), int64_fields("surprisal")
    )
    extract_ngrams = partial(_extract_ngrams, order, exchange.n_shards)
    requests = corpus.per_block(
        lambda block, training_rows: _count(
            exchange, block, extract_ngrams(block), training_rows
        ),
        REQUEST_SCHEMA,
        trusted_rows.where(~F.col("held_out")),
    )
    hops = exchange.deliver(materialize(requests))
    counts = exchange.merged(hops, "shard long, key long, count long")
    model = with_smoothed_probabilities(
        materialize(counts.withColumnRenamed("key", "gram")), order
    )
    scores = corpus.per_block(
        lambda block, responses: _score_block(
            block, extract_ngrams(block), exchange.received(responses)
        ),
        "block long, row long, language string, surprisal double",
        exchange.answer(hops, _lookup_surprisal, model.drop("count")),
    )
    return corpus.attach(
        _apply_thresholds(
            materialize(scores), trusted_rows.where("held_out"), quantile, slack
        )
    )


class _BlockNgrams(NamedTuple):
    """A block's distinct n-grams and the index of the n-gram ending at each padded text byte."""

    distinct: np.ndarray
    shards: np.ndarray
    by_shard: np.ndarray
    places: np.ndarray
    is_padding: np.ndarray
    is_loop: np.ndarray
    bounds: np.ndarray


def _extract_ngrams(order: int, n_shards: int, block: Block) -> _BlockNgrams:
    data, bounds = block.texts
    ends = np.repeat(bounds[1:], order)
    is_loop = np.insert(_find_repetition_loops(block), ends, False)
    markers = np.tile(
        np.array([END] + [START] * (order - 1), np.uint8), len(bounds) - 1
    )
    padded = np.concatenate(
        [np.full(7, START, np.uint8), np.insert(data, ends, markers)]
    )
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    ngrams = pa.array(windows & (N_SYMBOLS**order - 1)).dictionary_encode()

    distinct = ngrams.dictionary.to_numpy()
    shards = mix64(distinct.view(np.uint64)) % n_shards
    return _BlockNgrams(
        distinct,
        shards,
        np.lexsort((distinct, shards)),
        ngrams.indices.to_numpy(),
        padded[7:] == START,
        is_loop,
        lengths_to_bounds(np.diff(bounds) + order),
    )


def _find_repetition_loops(block: Block) -> np.ndarray:
    """Flag a phrase's bytes from its third consecutive occurrence, including leading whitespace."""
    words = TokenizedWords.of(block.texts)
    word_ids = words.lower_case.dictionary_encode().indices.to_numpy()
    doc_indices = bounds_to_parent_indices(words.bounds)
    is_loop_word = np.zeros(len(word_ids), bool)
    for period in range(1, MAX_LOOP_WORDS + 1):
        repeats = np.flatnonzero(word_ids[period:] == word_ids[:-period])
        repeats = (
            repeats[doc_indices[repeats] == doc_indices[repeats + period]] + period
        )
        starts, ends = merge_ranges(repeats, repeats + 1)
        is_loop_word[spread(starts + period, (ends - starts - period).clip(0))] = True
    loop_words = np.flatnonzero(is_loop_word)
    is_loop = np.zeros(len(block.texts.data), bool)
    is_loop[
        spread(
            words.ends[loop_words - 1],
            words.ends[loop_words] - words.ends[loop_words - 1],
        )
    ] = True
    return is_loop


def _count(
    exchange: Exchange, block: Block, ngrams: _BlockNgrams, training_rows: pa.Table
) -> Columns:
    is_training = pc.is_in(block.rows["row"], training_rows["row"]).to_numpy()
    is_training = np.repeat(is_training, np.diff(ngrams.bounds))
    ngram_indices = ngrams.places[is_training & ~ngrams.is_padding & ~ngrams.is_loop]
    counts = np.bincount(ngram_indices, minlength=len(ngrams.distinct))
    shard_order = ngrams.by_shard
    return exchange.ask(
        block,
        ngrams.shards[shard_order],
        key=ngrams.distinct[shard_order],
        count=counts[shard_order],
    )


def _lookup_surprisal(asked: pa.Table, model: pa.Table) -> Columns:
    probabilities = model["probability"].take(pc.index_in(asked["key"], model["gram"]))
    return {"surprisal": np.rint(-_UNITS_PER_NAT * np.log(probabilities.to_numpy()))}


def _score_block(block: Block, ngrams: _BlockNgrams, responses: pa.Table) -> Columns:
    ngram_surprisals = np.empty(len(responses), np.int32)
    ngram_surprisals[ngrams.by_shard] = responses["surprisal"].to_numpy()
    surprisals = ngram_surprisals[ngrams.places]
    surprisals[ngrams.is_padding] = 0
    surprisals[ngrams.is_loop] = round(_UNITS_PER_NAT * np.log(N_SYMBOLS))

    n_bytes = np.diff(block.texts.bounds)
    totals = np.array(
        [
            doc_surprisals.sum()
            for doc_surprisals in np.split(surprisals, ngrams.bounds[1:-1])
        ]
    )
    return {
        **{name: block.rows[name] for name in (*_POSITION_COLUMNS, "language")},
        "surprisal": pa.array(
            totals / _UNITS_PER_NAT / (n_bytes + 1), mask=n_bytes == 0
        ),
    }


def _apply_thresholds(
    scores: DataFrame, held_out: DataFrame, quantile: float, slack: float
) -> DataFrame:
    """Calibrate perplexity thresholds on the held-out rows and apply them to each ``row``.

    Quantiles are computed on rounded scores, which have only thousands of distinct values.
    """
    held_out_scores = LookupTable.measured(held_out.select("row")).attach(
        scores, ["row"], "left_semi"
    )
    rollup_keys = F.array_distinct(F.array("language", F.lit(None)))
    thresholds = LookupTable.stored(
        held_out_scores.select(F.explode(rollup_keys).alias("language"), "surprisal")
        .groupBy("language")
        .agg(F.percentile(F.round("surprisal", 3), quantile).alias("usual"))
    )
    (global_threshold,) = thresholds.table.where("language IS NULL").select(
        "usual"
    ).first() or [None]
    perplexity = F.exp("surprisal")
    max_perplexity = slack * F.exp(F.coalesce("usual", F.lit(global_threshold)))
    judged_by = F.when(F.col("usual").isNotNull(), "language")
    return thresholds.attach(scores, ["language"], spread_by=["row"]).select(
        *_POSITION_COLUMNS,
        perplexity.alias("perplexity"),
        max_perplexity.alias("max_perplexity"),
        judged_by.otherwise("nothing" if global_threshold is None else "all").alias(
            "judged_by"
        ),
        F.coalesce(perplexity <= max_perplexity, perplexity.isNotNull()).alias("keep"),
    )
