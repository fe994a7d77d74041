"""Detection of benchmark items in a corpus, even with different numbers, names or units.

Texts are normalised to templates, in which each number, name and unit is a typed slot. Every
n-gram window of a document's template is hashed and joined to the benchmark's windows. Windows that
match an item at the same offset form an alignment, which counts only if its slots are consistent:
where the item repeats a value, the document must repeat its own. Only built-in Spark functions are
used, and as long as the benchmark can be broadcast, only matching windows are shuffled.

A slot may span several words, as in "Mr. Smith" or "twenty-five". Names are detected by
capitalisation or, in text without capitals, by being outside the benchmark's vocabulary.

Every window is also hashed verbatim in lower case, which finds copies case-insensitively. The
template of a window that is mostly slots is weak evidence, so such a window counts only as a
verbatim match or as part of an alignment with enough literal tokens in total.

Texts with the same matching windows at the same relative offsets are deduplicated into one pattern
before alignment. Boilerplate shared by many items and many documents is therefore joined to those
items once, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.documents import with_result_columns, make_working_copy
from vigilog.relational.columns import explode_variants, union_by_name
from vigilog.relational.lookup import LookupTable
from vigilog.workspace import materialize

# English number words, and units of length, mass, volume, time and currency.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros rupee rupees percent degree degrees
""".split()
UNIT_SIGNS = "$€£¥₹%°"
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "St")

# Scripts written without spaces, in which each character is a token: Thai, Lao, kana, Han.
_UNSPACED = r"฀-໿぀-ヿ㐀-鿿"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]"
_DIGITS = r"[0-9]++(?:[.,][0-9]++){0,6}+"
# The first alternative and the lookahead on a number word's first letters are only optimisations.
_TOKEN = (
    rf"[a-z]++{_LETTER}*+|{_LETTER}++|{_DIGITS}|[{UNIT_SIGNS}{_UNSPACED}]|\p{{N}}++"
)
_FIRST_LETTERS = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
)
_NUMBER_WORD = rf"(?i:(?={_FIRST_LETTERS})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
_NAME = rf"\p{{Lu}}\p{{Ll}}{_LETTER}*+"
_PHRASE = (
    rf"(?:{_DIGITS}|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD}){{1,7}}"
    rf"|(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\. )?{_NAME}(?:[ -]{_NAME}){{0,3}}|{_TOKEN}"
)
_NAME_SLOT, _NUMBER_SLOT, _UNIT_SLOT = range(3)
_FILTER_CELLS_PER_WORD = 8
_MAX_FILTER_CELLS = 2**17
_FILLINGS = ("filling", "own_filling")
_LEAK = ("pattern", "item", "item_id", "n_tokens")

# Predicate that tests whether a lower-case word's hash is in the benchmark's vocabulary.
Vocabulary = Callable[[Column], Column]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked.

    Attributes:
        window: Number of tokens per hashed window. A shorter item is a single window.
        min_literals: Minimum number of literal (non-slot) tokens in an alignment. Below this, only
            windows that match verbatim count.
        min_tokens: Number of matched tokens that counts as a leak, regardless of item length.
        min_coverage: Fraction of an item's tokens that also counts as a leak when matched.
        min_agreement: Fraction of an item's repeated slot values that an alignment must repeat.
        min_item_tokens: Shorter items, such as one-word answers, are counted only as mentions.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_agreement: float = 0.5
    min_item_tokens: int = 2


def tokenize(text: Column) -> Column:
    """Split text into lower-cased words, numbers and unit symbols. Null gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(f" ?+({_TOKEN})")
    )


def tokenize_phrases(text: Column) -> Column:
    """Split text into tokens, preserving case and keeping multi-word names and numbers together."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f" ?+({_PHRASE})"))


def _canonicalize_phrase(
    phrase: Column, phrase_hash: Column, in_vocabulary: Vocabulary
) -> Column:
    """Return the slot for a number, unit, or capitalised or unknown word, else ``phrase_hash``."""

    def is_one_of(words: list[str]) -> Column:
        return phrase_hash.isin([F.xxhash64(F.lit(word)) for word in words])

    starts_with_digit = (phrase < ":") & (phrase >= "0")
    is_number_phrase = (phrase.contains(" ") | phrase.contains("-")) & phrase.rlike(
        f"^{_NUMBER_WORD}"
    )
    is_capitalised = ~phrase.between("a", "{") & phrase.rlike(r"^\p{Lu}\p{Ll}")
    return (
        F.when(
            starts_with_digit | is_one_of(NUMBER_WORDS) | is_number_phrase, _NUMBER_SLOT
        )
        .when(is_one_of([*UNIT_WORDS, *UNIT_SIGNS]), _UNIT_SLOT)
        .when(~in_vocabulary(phrase_hash) | is_capitalised, _NAME_SLOT)
        .otherwise(phrase_hash)
    )


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Flag documents that contain an item from ``benchmark``, a table of ``item_id`` and ``text``.

    Verbatim matching ignores punctuation, whitespace and case. Adds:

    - ``contaminated`` and ``n_items``: whether any items leaked, and how many. Items with the same
      tokens count once.
    - ``item_id``: the item with the most ``matched_tokens`` (smallest ID on ties), or null.
    - ``coverage``: the fraction of that item's tokens that matched, or 0.
    - ``reparameterised``: whether some of those tokens matched with different slot values.
    - ``n_mentions``: the number of matched items that are too short to count as leaks.

    Null and empty texts are never flagged, and items without tokens never match. Any other item
    matches wherever its tokens appear consecutively. See :mod:`vigilog.llm` for row and column
    edge cases.
    """
    rows = make_working_copy(docs)
    fingerprint = F.unhex(F.md5("text"))
    in_vocabulary = _build_vocabulary_filter(benchmark)
    item_windows = LookupTable.stored(
        _build_item_windows(benchmark, rules, in_vocabulary)
    )
    widths = sorted(
        row.width for row in item_windows.table.select("width").distinct().collect()
    )
    texts = rows.select("doc_id", fingerprint.alias("fingerprint"), "text")
    doc_windows = _build_windows(
        _build_text_variants(texts, in_vocabulary), widths or [rules.window]
    )
    item_keys = LookupTable.stored(item_windows.table.select("width", "key").distinct())
    hits = item_keys.attach(
        doc_windows, ["width", "key"], "inner", spread_by=["fingerprint", "doc_id"]
    )
    patterns = materialize(_build_hit_patterns(hits))

    pattern_windows = patterns.dropDuplicates(["pattern"]).select(
        "pattern", F.inline("hits")
    )
    matches = _matches(pattern_windows, item_windows)
    alignments = _consistent_alignments(matches.where(~F.col("verbatim")), rules)
    verbatim_matches = matches.where("verbatim").select(
        *_LEAK, F.col("places").alias("copied")
    )
    leaks = LookupTable.stored(
        _summarize_leaks(union_by_name([alignments, verbatim_matches]), rules)
    )
    text_leaks = leaks.attach(
        patterns.drop("hits"), ["pattern"], "inner", spread_by=["fingerprint"]
    )
    leaks_by_fingerprint = LookupTable.stored(text_leaks.drop("pattern"))
    rows = leaks_by_fingerprint.attach(
        rows, {"fingerprint": fingerprint}, spread_by=["doc_id"]
    )
    result_columns = {
        "contaminated": F.col("matched_tokens").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "item_id": F.col("item_id"),
        "matched_tokens": F.coalesce("matched_tokens", F.lit(0)),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
        "reparameterised": F.coalesce("reparameterised", F.lit(False)),
        "n_mentions": F.coalesce("n_mentions", F.lit(0)),
    }
    return with_result_columns(
        docs, rows.withColumns(result_columns), list(result_columns)
    )


def _build_vocabulary_filter(benchmark: DataFrame) -> Vocabulary:
    """Build a Bloom filter, at most 1 MiB in size, of the benchmark's uncapitalised words.

    A false positive treats a lower-case name as an ordinary word, in both items and documents.
    """
    phrases = benchmark.select(F.explode(tokenize_phrases(F.col("text"))).alias("word"))
    words = phrases.where(~F.col("word").rlike(f"^{_NAME}"))
    hashes = words.select(F.xxhash64(F.lower("word")).alias("hash")).distinct()
    n_cells = min(_MAX_FILTER_CELLS, 1 + _FILTER_CELLS_PER_WORD * hashes.count())

    def locate_bit(word_hash: Column) -> tuple[Column, Column]:
        cell = F.shiftrightunsigned(word_hash, 6) % n_cells
        return cell.cast("int"), word_hash.bitwiseAND(63).cast("int")

    def in_vocabulary(word_hash: Column) -> Column:
        cell, bit = locate_bit(word_hash)
        return F.bit_get(F.get(bitset, cell), bit) == 1

    set_bits = hashes.select(*locate_bit(F.col("hash"))).toDF("cell", "bit")
    bitmasks = dict(
        set_bits.groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect()
    )
    bitset = F.from_json(
        F.lit(str([bitmasks.get(i, 0) for i in range(n_cells)])), "array<long>"
    )
    return in_vocabulary


def _build_text_variants(texts: DataFrame, in_vocabulary: Vocabulary) -> DataFrame:
    """Emit a ``verbatim`` and a template row per text, with lower-cased ``values`` and ``hashes``."""
    text, verbatim, tokens = map(F.col, ("text", "verbatim", "pieces"))
    lowercased = F.transform(tokens, lambda phrase: F.lower(phrase))
    token_hashes = F.transform("values", lambda value: F.xxhash64(value))
    template = F.zip_with(
        tokens,
        token_hashes,
        lambda phrase, h: _canonicalize_phrase(phrase, h, in_vocabulary),
    )
    return (
        texts.withColumn("verbatim", F.explode(F.lit([False, True])))
        .withColumn(
            "pieces", F.when(verbatim, tokenize(text)).otherwise(tokenize_phrases(text))
        )
        .withColumn("values", F.when(verbatim, tokens).otherwise(lowercased))
        .withColumn("hashes", F.when(verbatim, token_hashes).otherwise(template))
        .drop("text", "pieces")
    )


def _build_windows(
    variants: DataFrame, widths: list[int], **extra_columns: Column
) -> DataFrame:
    """Explode text variants into windows with ``width``, ``start``, ``filling`` and a hash ``key``.

    Any ``extra_columns`` are evaluated per window and added as well.
    """
    width, start, hashes = map(F.col, ("width", "start", "hashes"))
    starts = F.when(
        F.size(hashes) >= width, F.sequence(F.lit(0), F.size(hashes) - width)
    )
    key_parts = (
        F.when(width > i, F.get(hashes, start + i)) for i in range(max(widths))
    )
    key = F.xxhash64("verbatim", *key_parts)
    window_values = F.slice("values", start + 1, width)
    return (
        variants.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("start", F.explode(starts))
        .withColumns({"key": key, "filling": window_values, **extra_columns})
        .drop("values", "hashes")
    )


def _build_item_windows(
    benchmark: DataFrame, rules: LeakRules, in_vocabulary: Vocabulary
) -> DataFrame:
    """Build each item's windows in original and lower case, with the variant ID in ``reading``.

    Each window has an ``is_slot`` mask, an ``n_literals`` count and the item token positions that it
    covers (``places``). A template containing only name slots would match any foreign-language
    text, so such windows are only matched verbatim.
    """
    text, start, width = map(F.col, ("text", "start", "width"))
    items = benchmark.groupBy(tokenize(text).alias("tokens")).agg(
        F.min("item_id").alias("item_id"),
        F.min_by(text, F.struct("item_id", text)).alias("text"),
    )
    case_variants = items.select(
        F.xxhash64("tokens").alias("item"),
        "item_id",
        F.size("tokens").alias("n_tokens"),
        F.explode(F.array(text, F.lower(text))).alias("text"),
    )
    # Repeat each value's index once for every token it has beyond the first.
    extra_tokens = F.transform(
        "values", lambda value, i: F.array_repeat(i, F.size(tokenize(value)) - 1)
    )
    variants = _build_text_variants(case_variants, in_vocabulary).withColumns(
        {"reading": F.xxhash64("verbatim", "hashes"), "extras": F.flatten(extra_tokens)}
    )

    def to_token_position(value_index: Column) -> Column:
        return value_index + F.size(F.filter("extras", lambda i: i < value_index))

    window_hashes = F.slice("hashes", start + 1, width)
    windows = _build_windows(
        variants,
        list(range(1, rules.window + 1)),
        is_slot=F.transform(
            window_hashes, lambda h: h.isin(_NAME_SLOT, _NUMBER_SLOT, _UNIT_SLOT)
        ),
        places=F.sequence(
            to_token_position(start), to_token_position(start + width) - 1
        ),
        is_wanted=(width == F.least(F.size("hashes"), F.lit(rules.window)))
        & (F.size(F.array_remove(window_hashes, _NAME_SLOT)) > 0),
    )
    return (
        windows.where("is_wanted")
        .withColumn("n_literals", F.size(F.array_remove("is_slot", True)))
        .drop("extras", "is_wanted")
        .distinct()
    )


def _build_hit_patterns(hits: DataFrame) -> DataFrame:
    """Collect each text's ``hits``, positioned relative to the first, and hash them as ``pattern``.

    The collected set is bounded by the number of windows in a single text.
    """
    doc_values = F.col("filling").alias("own_filling")
    hit = F.struct(F.col("start").alias("own_start"), "width", "key", doc_values)
    relative_hits = F.transform(
        "hits",
        lambda hit: hit.withField("own_start", hit["own_start"] - F.col("first")),
    )
    return (
        hits.groupBy("fingerprint")
        .agg(
            F.sort_array(F.collect_set(hit)).alias("hits"),
            F.min("start").alias("first"),
        )
        .select("fingerprint", relative_hits.alias("hits"))
        .withColumn("pattern", F.unhex(F.md5(F.to_json("hits"))))
    )


def _matches(pattern_windows: DataFrame, item_windows: LookupTable) -> DataFrame:
    """Join pattern windows to matching item windows and add the ``offset`` between them.

    A slot-only template matches any list of numbers or names at every offset, so it is only
    checked at offsets where another window of the same item has matched.
    """
    start = F.col("start")
    join_keys = ["width", "key"]
    is_slot_only = ~F.col("verbatim") & (F.col("n_literals") == 0)
    anchors = replace(item_windows, table=item_windows.table.where(~is_slot_only))
    anchor_matches = anchors.attach(
        pattern_windows, join_keys, "inner", spread_by=["pattern"]
    )
    anchor_matches = anchor_matches.withColumn("offset", F.col("own_start") - start)
    slot_only_windows = LookupTable.measured(item_windows.table.where(is_slot_only))
    if not slot_only_windows.n_bytes:
        return anchor_matches
    offsets = anchor_matches.select("pattern", "item", "reading", "offset").distinct()
    candidates = slot_only_windows.attach(
        offsets, ["item", "reading"], "inner", spread_by=["pattern"]
    )
    candidates = candidates.withColumn("own_start", start + F.col("offset"))
    return anchor_matches.unionByName(
        candidates.join(pattern_windows, ["pattern", "own_start", *join_keys])
    )


def _consistent_alignments(matches: DataFrame, rules: LeakRules) -> DataFrame:
    """Return ``fitting`` and ``contradicted`` item token positions per pattern, item and offset.

    An alignment counts in full if it has enough literals and its slots are consistent. Otherwise,
    its informative windows (those with enough literals of their own) count if their slots are
    consistent. Slots are compared by their last word, so "Then Ann" matches "Ann". Each collected
    set is bounded by the item's token count.
    """
    item_value, doc_value = (
        F.substring_index(F.get(column, "n"), " ", -1) for column in _FILLINGS
    )
    position = F.col("start") + F.col("n")
    at_slot = F.col("at_slot")
    slot = F.struct(
        position.alias("position"),
        item_value.alias("value"),
        doc_value.alias("own_value"),
    )
    is_informative = F.col("n_literals") >= rules.min_literals
    alignments = (
        matches.select("*", F.posexplode("is_slot").alias("n", "at_slot"))
        .groupBy(*_LEAK, "reading", "offset")
        .agg(
            F.collect_set("places").alias("places"),
            F.collect_set(F.when(at_slot, slot)).alias("slots"),
            F.collect_set(F.when(~at_slot, position)).alias("literals"),
            F.collect_set(F.when(is_informative, F.col("places"))).alias(
                "telling_places"
            ),
            F.collect_set(F.when(is_informative & at_slot, slot)).alias(
                "telling_slots"
            ),
        )
    )
    is_full_match = (F.size("literals") >= rules.min_literals) & _slots_are_consistent(
        F.col("slots"), rules
    )
    is_partial_match = _slots_are_consistent(F.col("telling_slots"), rules)
    positions = F.when(is_full_match, F.col("places")).when(
        is_partial_match, F.col("telling_places")
    )
    contradicted = F.flatten(
        F.when(~is_full_match & ~is_partial_match, F.col("telling_places"))
    )
    return alignments.select(
        *_LEAK,
        F.flatten(positions).alias("fitting"),
        contradicted.alias("contradicted"),
    )


def _slots_are_consistent(slots: Column, rules: LeakRules) -> Column:
    """Check that a document repeats its values in enough of the slots where the item repeats one."""
    n_values = F.size(F.array_distinct(slots["value"]))
    n_pairs = F.size(F.array_distinct(F.arrays_zip(slots["value"], slots["own_value"])))
    n_repeats = F.size(slots) - n_values
    n_consistent = F.size(slots) - n_pairs
    return n_consistent >= rules.min_agreement * n_repeats


def _summarize_leaks(alignments: DataFrame, rules: LeakRules) -> DataFrame:
    """Return leak and mention counts, and the longest leak, for each pattern that matches an item.

    Unless the whole item matches verbatim, tokens between inconsistent slots are excluded.
    """
    matched_tokens = F.col("matched_tokens")
    coverage = F.col("coverage")
    longest_first = F.struct(
        -matched_tokens, "item_id", matched_tokens, coverage, "reparameterised"
    )
    kinds = ("fitting", "copied", "contradicted")
    aligned, verbatim, contradicted = (
        F.collect_set(F.when(F.col("kind") == kind, F.col("place"))) for kind in kinds
    )
    partial_positions = F.array_union(aligned, F.array_except(verbatim, contradicted))
    positions = F.when(F.size(verbatim) == F.col("n_tokens"), verbatim).otherwise(
        partial_positions
    )
    is_leak = F.col("n_tokens") >= rules.min_item_tokens
    return (
        alignments.select(
            *_LEAK,
            explode_variants({"kind": kind, "places": F.col(kind)} for kind in kinds),
        )
        .withColumn("place", F.explode(F.array_distinct("places")))
        .groupBy(*_LEAK)
        .agg(
            F.size(positions).cast("long").alias("matched_tokens"),
            (F.size(F.array_except(positions, verbatim)) > 0).alias("reparameterised"),
        )
        .withColumn("coverage", matched_tokens / F.col("n_tokens"))
        .where((matched_tokens >= rules.min_tokens) | (coverage >= rules.min_coverage))
        .groupBy("pattern")
        .agg(
            F.count_if(is_leak).alias("n_items"),
            F.count_if(~is_leak).alias("n_mentions"),
            F.min(F.when(is_leak, longest_first)).alias("longest"),
        )
        .select("pattern", "n_items", "n_mentions", "longest.*")
    )
