"""Exact and near-duplicate removal for paragraphs and passages, keeping the earliest occurrence.

Each paragraph gets a MinHash signature, split into LSH bands. Paragraphs that collide in a band are
joined and verified by exact Jaccard similarity. The verified pairs form a graph, and only the
earliest paragraph of each connected component is kept. A text shorter than an excerpt (a sliding
window of ``min_words`` words) is also compared as a whole, ignoring line breaks.

Paragraph similarity misses passages embedded in other text. After paragraph deduplication, the
excerpt starting at each word is therefore removed too if an identical one occurs earlier *in
retained text*. Together these excerpts cover a duplicate passage from its first word to its last.
Few of them need comparing: sampled shorter word n-grams, the anchors, are counted along with the
bands, and an excerpt containing an anchor that occurs only once must be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    iter_chunk_slices,
    hash_byte_strings,
    merge_ranges,
    bounds_to_parent_indices,
    mix64,
    iter_byte_ranges,
    find_component_roots,
    spread,
)
from vigilog.llm.blocks import MAX_ID, Block, Columns, Corpus, flat_map_rows
from vigilog.llm.exchange import (
    REQUEST_SCHEMA,
    Exchange,
    keep_earliest,
    int64_fields,
    with_corpus_counts,
)
from vigilog.llm.packets import pack_integers, unpack_all
from vigilog.llm.removal import REMOVAL_RESULT_SCHEMA, remove_ranges
from vigilog.llm.words import TokenizedWords, shingle_hashes
from vigilog.operators.components import connected_components
from vigilog.relational.columns import union_by_name
from vigilog.relational.lookup import LookupTable
from vigilog.sources.tables import save
from vigilog.workspace import materialize, new_scratch_path

# Paragraphs longer than this count proportionally more towards the tile size.
_USUAL_BYTES = 2048
_ANCHOR_ONE_IN = 8
_MATRIX_CELLS = 2**21
_AGE = ("doc_id", "block")
_COLLISIONS = (
    "block long, doc_id long, start long, end long, digest long, bands array<long>, words binary, "
    "suspects binary"
)


@dataclass(frozen=True)
class ParagraphRules:
    """Thresholds and tuning parameters for duplicate detection.

    Attributes:
        min_percent: The minimum Jaccard similarity of near-duplicates' shingle sets, in percent.
        min_words: The excerpt length, and so the shortest duplicate removed from within other text.
        min_paragraph_words: The shortest paragraph that is compared. By default headings, notices
            and licence lines may repeat; a value such as 6 removes this boilerplate too.
        min_text_words: The shortest whole text that is compared.
        recall: The minimum probability that two paragraphs at the threshold collide in a band.
        max_hashes: The maximum signature length allowed for reaching that recall.
        tile_size: The approximate number of paragraphs per tile, a subset of an LSH bucket that one
            task compares with itself or another tile.
    """

    shingle_words: int = 5
    min_percent: int = 80
    min_words: int = 40
    recall: float = 0.999
    max_hashes: int = 96
    tile_size: int = 512
    min_paragraph_words: int = 30
    min_text_words: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_paragraph_words:
            raise ValueError("shingle_words must be from 1 to min_paragraph_words")
        if self.min_words < 2 or self.min_text_words < 1:
            raise ValueError(
                "min_words must be at least 2, and min_text_words at least 1"
            )
        if not (0 < self.min_percent < 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must lie between 0 and 100, and recall between 0 and 1"
            )

    @property
    def anchor_words(self) -> int:
        """The anchor length: short enough for an excerpt to hold many, long enough to be rare."""
        return max(1, 2 * self.min_words // 5)

    def banding(self) -> tuple[int, int]:
        """Return ``(n_bands, n_rows)`` for the longest feasible bands (fewest false positives)."""
        for n_rows in range(self.max_hashes, 0, -1):
            log_miss_prob = math.log1p(-((self.min_percent / 100) ** n_rows))
            n_bands = math.ceil(math.log1p(-self.recall) / log_miss_prob)
            if n_bands * n_rows <= self.max_hashes:
                return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def remove_repeated_paragraphs(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules()
) -> DataFrame:
    """Deduplicate similar paragraphs and identical excerpts, keeping the earliest of each cluster.

    A paragraph is a line. Words are split on ASCII whitespace, with A to Z lowercased. Occurrences
    are ordered by ``doc_id``, then by read order and position in the text. Adds:

    - ``removed_spans``: the maximal removed spans, as half-open ranges of UTF-8 bytes.
    - ``kept_text``: the remaining text, null for a null text, and ``kept_bytes``, its bytes.

    Null texts and those under ``min_text_words`` are unchanged. Identical word sequences are
    matched by a 64-bit hash. The package's rules for unusual rows and columns apply.
    """
    corpus = Corpus.save(docs)
    extract_units = partial(_extract_units, rules)
    find_collisions = partial(_find_collisions, rules)
    collisions = with_corpus_counts(
        corpus, extract_units, find_collisions, _COLLISIONS, 3
    )
    saved_collisions = save(
        collisions, new_scratch_path(docs.sparkSession, "collisions")
    )
    candidates = saved_collisions.select("block", "suspects").dropna()
    findings = materialize(
        union_by_name(
            [
                _find_duplicate_units(saved_collisions.dropna(subset="digest"), rules),
                candidates,
            ]
        )
    )

    exchange = Exchange.over(
        corpus, 1, int64_fields("key", *_AGE), int64_fields(*_AGE), keep_earliest
    )
    requests = corpus.per_block(
        partial(_build_excerpt_requests, rules, exchange), REQUEST_SCHEMA, findings
    )
    responses = exchange.answer(
        exchange.deliver(requests), lambda shard: {c: shard[c] for c in _AGE}
    )
    deduplicate = partial(_remove_duplicates, rules, exchange)
    return corpus.annotate(
        deduplicate, REMOVAL_RESULT_SCHEMA, union_by_name([findings, responses])
    )


def _find_duplicate_units(units: DataFrame, rules: ParagraphRules) -> DataFrame:
    """Return ``block``, ``start`` and ``end`` of all units except the earliest per component."""
    clustered = LookupTable.stored(_cluster_similar_units(units, rules)).attach(
        units.drop("bands", "words"),
        {"node": F.col("digest")},
        spread_by=["block", "start"],
    )
    unit_key = ["doc_id", "block", "start", "end", "digest"]
    earliest = clustered.groupBy(F.coalesce("component", "digest")).agg(
        F.min(F.struct(unit_key)).alias("unit")
    )
    duplicates = units.join(
        earliest.select("unit.*").hint("merge"), unit_key, "left_anti"
    )
    return duplicates.select("block", "start", "end")


class _DedupUnits(NamedTuple):
    """The byte ranges of a block's paragraphs, followed by its short texts, which have no bands.

    ``anchors`` are the hashes of the sampled n-grams of ``words``, starting at ``anchor_places``.
    """

    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    bands: np.ndarray
    words: TokenizedWords
    anchor_places: np.ndarray
    anchors: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        return np.concatenate([self.digests, self.bands.ravel(), self.anchors])


def _extract_units(rules: ParagraphRules, block: Block) -> _DedupUnits:
    words = TokenizedWords.of(block.texts)
    hashes = words.hashes()
    remaining = words.remaining()
    shingles = shingle_hashes(hashes, remaining, rules.shingle_words)

    line_starts = np.searchsorted(
        words.starts, np.flatnonzero(block.texts.data == ord("\n"))
    )
    line_bounds = np.sort(np.concatenate([line_starts, words.bounds]))
    is_long_line = np.diff(line_bounds) >= rules.min_paragraph_words
    first_words = line_bounds[:-1][is_long_line]
    lengths = np.diff(line_bounds)[is_long_line]
    n_shingles = lengths - rules.shingle_words + 1
    bands = _compute_band_keys(
        RaggedArray(
            shingles[spread(first_words, n_shingles)], lengths_to_bounds(n_shingles)
        ),
        rules,
    )

    word_counts = np.diff(words.bounds)
    is_short_text = (word_counts >= rules.min_text_words) & (
        word_counts < rules.min_words
    )
    last_words = (
        np.concatenate([first_words + lengths, words.bounds[1:][is_short_text]]) - 1
    )
    first_words = np.concatenate([first_words, words.bounds[:-1][is_short_text]])
    digests = hash_byte_strings(
        iter_byte_ranges(hashes.tobytes(), 8 * first_words, 8 * (last_words + 1))
    )
    # Rehash texts to keep them out of paragraph clusters, where one could displace its longest line.
    digests[len(bands) :] = mix64(digests[len(bands) :])

    ngram_hashes = _hash_word_ngrams(hashes, rules.anchor_words)
    anchor_positions = np.flatnonzero((ngram_hashes >> 56) % _ANCHOR_ONE_IN == 0)
    starts = words.starts[first_words]
    ends = words.ends[last_words]
    return _DedupUnits(
        starts,
        ends,
        digests,
        bands,
        words,
        anchor_positions,
        mix64(ngram_hashes[anchor_positions]),
    )


def _hash_word_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes


def _compute_band_keys(paragraphs: RaggedArray, rules: ParagraphRules) -> np.ndarray:
    """Return one row per paragraph with a hash of each band of its MinHash signature."""
    n_bands, n_rows = rules.banding()
    multipliers = (
        mix64(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    shingles = paragraphs.data.astype(np.uint32)
    keys = np.tile(
        np.arange(n_bands, dtype=np.uint64) << 32, (len(paragraphs.bounds) - 1, 1)
    )
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(shingles * multiplier, paragraphs.bounds[:-1])
        keys[:, i // n_rows] = mix64(keys[:, i // n_rows] + min_hashes)
    return keys


def _find_collisions(
    rules: ParagraphRules, block: Block, units: _DedupUnits, counts: np.ndarray
) -> Columns:
    """Return units with an exact duplicate or a band collision, plus a row of candidate ranges."""
    n_units = len(units.digests)
    n_paragraphs = len(units.bands)
    digest_counts, band_counts, anchor_counts = np.split(
        counts, [n_units, n_units + units.bands.size]
    )
    is_shared = (
        band_counts.reshape(units.bands.shape) > digest_counts[:n_paragraphs, None]
    )
    n_shared = np.zeros(len(digest_counts), np.int64)
    n_shared[:n_paragraphs] = is_shared.sum(axis=1)

    selected = np.flatnonzero((digest_counts > 1) | (n_shared > 0))
    starts = units.starts[selected]
    ends = units.ends[selected]
    data = block.texts.data
    words = [None] * len(selected)
    for i in np.flatnonzero(n_shared[selected]):
        words[i] = data[starts[i] : ends[i]].tobytes().lower()
    collisions = {
        "block": np.full(len(selected), block.number),
        "doc_id": block.ids_at(starts),
        "start": starts,
        "end": ends,
        "digest": units.digests[selected].view(np.int64),
        "bands": RaggedArray(
            units.bands[is_shared].view(np.int64), lengths_to_bounds(n_shared[selected])
        ).to_lists(),
        "words": words,
    }
    candidates = {
        "block": [block.number],
        "suspects": [
            pack_integers(_find_candidate_ranges(rules, units, anchor_counts))
        ],
    }
    table = pa.concat_tables(
        map(pa.table, (collisions, candidates)), promote_options="default"
    )
    return dict(zip(table.column_names, table.columns))


def _find_candidate_ranges(
    rules: ParagraphRules, units: _DedupUnits, counts: np.ndarray
) -> np.ndarray:
    """Return the starts, then the ends, of the byte ranges whose excerpts have no unique anchor."""
    words = units.words
    is_unique = np.zeros(len(words.starts), bool)
    is_unique[units.anchor_places[counts == 1]] = True
    prefix_sums = lengths_to_bounds(is_unique)
    first_words = np.flatnonzero(words.remaining() >= rules.min_words)
    n_unique = (
        prefix_sums[first_words + rules.min_words - rules.anchor_words + 1]
        - prefix_sums[first_words]
    )
    starts, ends = merge_ranges(
        first_words[n_unique == 0], first_words[n_unique == 0] + 1
    )
    return np.concatenate(
        [words.starts[starts], words.ends[ends + rules.min_words - 2]]
    )


def _cluster_similar_units(units: DataFrame, rules: ParagraphRules) -> DataFrame:
    """Return the ``component`` of each digest (``node``) with a near-duplicate in some LSH bucket.

    Large buckets are split into tiles, differently in each band, so that comparisons within tiles
    already connect large groups of near-duplicates. A second pass compares across tiles, only for
    paragraphs that are still disconnected.
    """
    paragraphs = materialize(
        units.dropna(subset="words")
        .select("digest", "words", "bands")
        .dropDuplicates(["digest"])
    )
    weight = F.greatest(F.length("words"), F.lit(_USUAL_BYTES)).alias("weight")
    members = paragraphs.select(
        "digest", "words", weight, F.explode("bands").alias("band")
    )
    bucket_sizes = members.groupBy("band").agg(
        _count_tiles(F.sum("weight"), rules).alias("n_tiles")
    )
    large_buckets = LookupTable.stored(bucket_sizes.where(F.col("n_tiles") > 1))
    members = large_buckets.attach(members, ["band"], spread_by=["digest"])

    tile = F.pmod(F.xxhash64("band", "digest"), F.coalesce("n_tiles", F.lit(1)))
    tiled = members.withColumns({"node": F.col("digest"), "own": tile, "other": tile})
    components = connected_components(_find_verified_links(tiled, rules)).select(
        "node", "component"
    )
    if not large_buckets.n_bytes:
        return components
    labelled = LookupTable.stored(components).attach(
        members.dropna(subset="n_tiles"), {"node": F.col("digest")}
    )
    contracted = labelled.withColumn("node", F.coalesce("component", "digest"))
    edges = _find_verified_links(_tiles_still_apart(contracted, rules), rules).union(
        components
    )
    return connected_components(edges).select("node", "component")


def _count_tiles(weight: Column, rules: ParagraphRules) -> Column:
    return F.ceil(weight / (_USUAL_BYTES * rules.tile_size))


def _tiles_still_apart(members: DataFrame, rules: ParagraphRules) -> DataFrame:
    """Assign each member its ``own`` tile, and emit one row per ``other`` tile to compare against.

    Members with the same ``node`` are already connected. A bucket's largest such component gets the
    last tiles, which are compared with the remaining tiles but not with each other.
    """
    largest = F.max(F.struct("weight", "node"))
    layouts = (
        members.groupBy("band", "node")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("band")
        .agg(
            largest["node"].alias("largest"),
            _count_tiles(largest["weight"], rules).alias("n_largest"),
            _count_tiles(F.sum("weight") - largest["weight"], rules).alias("n_rest"),
        )
    )
    n_rest = F.col("n_rest")
    n_largest = F.col("n_largest")
    in_largest = F.col("node") == F.col("largest")
    own_tile = F.when(in_largest, n_rest + F.pmod("digest", n_largest))
    n_other_tiles = F.when(in_largest, n_rest).otherwise(n_rest + n_largest)
    return (
        LookupTable.stored(layouts.where(n_rest > 0))
        .attach(members, ["band"], "inner", spread_by=["digest"])
        .withColumn("own", own_tile.otherwise(F.pmod("digest", n_rest)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_other_tiles - 1)))
    )


def _find_verified_links(tiled: DataFrame, rules: ParagraphRules) -> DataFrame:
    """Return edges ``(a, b)`` that connect the nodes of similar paragraphs in each tile pair."""
    own_tile = F.col("own")
    other_tile = F.col("other")
    low = F.least(own_tile, other_tile).alias("low")
    high = F.greatest(own_tile, other_tile).alias("high")
    member = F.struct("node", "words", (own_tile > other_tile).alias("second"))
    tile_pairs = (
        tiled.groupBy("band", low, high)
        .agg(F.collect_list(member).alias("members"))
        .select("members", (F.col("low") == F.col("high")).alias("within"))
    )
    return flat_map_rows(
        tile_pairs, partial(_find_spanning_links, rules), "a long, b long"
    )


def _find_spanning_links(
    rules: ParagraphRules, members: list[dict], within: bool
) -> Iterator[dict]:
    """Return enough verified edges to connect similar paragraphs within a tile or between two."""
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    shingle_sets = []
    for member in members:
        words = member["words"].split()
        shingles = set(zip(*(words[offset:] for offset in range(rules.shingle_words))))
        shingle_sets.append(
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        )
    sizes = np.array([*map(len, shingle_sets)])
    columns = np.concatenate(shingle_sets)
    rows = bounds_to_parent_indices(lengths_to_bounds(sizes))
    in_second_tile = np.array([member["second"] for member in members])
    left = np.flatnonzero(~in_second_tile)
    right = np.flatnonzero(in_second_tile != within)

    overlap = np.zeros((len(left), len(right)))
    for chunk in iter_chunk_slices(len(shingle_ids), 1 + _MATRIX_CELLS // len(members)):
        matrix = np.zeros((len(members), chunk.stop - chunk.start), np.float32)
        in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
        matrix[rows[in_chunk], columns[in_chunk] - chunk.start] = 1
        overlap += matrix[left] @ matrix[right].T
    size_sums = sizes[left, None] + sizes[right]
    roots = find_component_roots(
        (100 + rules.min_percent) * overlap >= rules.min_percent * size_sums
    )
    edges = {
        (left[root], i)
        for i, root in zip([*left, *right], np.hstack(roots))
        if root >= 0
    }
    return (
        {"a": members[a]["node"], "b": members[b]["node"]} for a, b in edges if a != b
    )


class _Excerpts(NamedTuple):
    """A block's candidate duplicate excerpts, and the byte ranges of its ``removed`` units.

    Each excerpt has a byte range and an index (``places``) into the distinct ``digests``. For each
    digest, ``keepers`` is the index of its first excerpt in retained text, or out of range if none.
    """

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    digests: np.ndarray
    keepers: np.ndarray
    removed: np.ndarray


def _find_excerpts(
    rules: ParagraphRules, block: Block, findings: pa.Table
) -> _Excerpts:
    range_starts, range_ends = unpack_all(findings["suspects"].drop_null()).reshape(
        2, -1
    )
    candidate_bytes = b"".join(
        iter_byte_ranges(block.texts.data.tobytes(), range_starts, range_ends)
    )
    bounds = lengths_to_bounds(range_ends - range_starts)
    words = TokenizedWords.of(
        RaggedArray(np.frombuffer(candidate_bytes, np.uint8), bounds)
    )
    first_words = np.flatnonzero(words.remaining() >= rules.min_words)
    offsets = (range_starts - bounds[:-1])[
        bounds_to_parent_indices(words.bounds)[first_words]
    ]
    starts = offsets + words.starts[first_words]
    ends = offsets + words.ends[first_words + rules.min_words - 1]
    hashes = _hash_word_ngrams(words.hashes(), rules.min_words)[first_words]
    digests, digest_indices = np.unique(hashes, return_inverse=True)

    removed = np.stack(
        [findings[name].drop_null().to_numpy() for name in ("start", "end")]
    )
    removed_starts, removed_ends = merge_ranges(*removed)
    is_retained = np.searchsorted(removed_starts, ends) == np.searchsorted(
        removed_ends, starts, "right"
    )
    first_retained = np.full(len(digests), len(starts))
    np.minimum.at(
        first_retained, digest_indices[is_retained], np.flatnonzero(is_retained)
    )
    return _Excerpts(starts, ends, digest_indices, digests, first_retained, removed)


def _build_excerpt_requests(
    rules: ParagraphRules, exchange: Exchange, block: Block, findings: pa.Table
) -> Columns:
    """Propose each digest's first retained excerpt as its earliest copy, or ``MAX_ID`` if none."""
    excerpts = _find_excerpts(rules, block, findings)
    return exchange.ask(
        block,
        (excerpts.digests >> 32) * np.uint64(exchange.n_shards) >> 32,
        key=excerpts.digests.view(np.int64),
        doc_id=np.append(block.ids_at(excerpts.starts), MAX_ID)[excerpts.keepers],
        block=np.where(excerpts.keepers < len(excerpts.starts), block.number, MAX_ID),
    )


def _remove_duplicates(
    rules: ParagraphRules, exchange: Exchange, block: Block, findings: pa.Table
) -> Columns:
    starts, ends, digest_indices, _, first_retained, removed = _find_excerpts(
        rules, block, findings
    )
    earliest = exchange.received(findings.filter(pc.is_valid(findings["answers"])))
    earliest_ids, earliest_blocks = (
        column.to_numpy()[digest_indices] for column in earliest.columns
    )
    doc_ids = block.ids_at(starts)
    has_earlier_copy = (earliest_ids < doc_ids) | (
        (earliest_ids == doc_ids) & (earliest_blocks < block.number)
    )
    is_duplicate = has_earlier_copy | (
        first_retained[digest_indices] < np.arange(len(starts))
    )
    return remove_ranges(
        block, *np.hstack([removed, [starts[is_duplicate], ends[is_duplicate]]])
    )
