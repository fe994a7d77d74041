"""Document fingerprinting by winnowing, using only built-in Spark functions.

Implements Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting", 2003. Each k-gram of words is hashed, and the minimum of each sliding window of
``window`` hashes is kept with its position as a *mark*. Two texts that share ``k + window - 1``
consecutive words are therefore guaranteed to share a hash, and its positions locate the match.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.llm.documents import with_result_columns, make_working_copy

KGRAM_WORDS = 5
WINDOW_SIZE = 8

# Scripts written without spaces, in which each character counts as a word: Thai, Lao, kana, Han.
_UNSPACED_SCRIPTS = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]"
_POSITION_MASK = 2**31 - 1
_SLICES_PER_PARTITION = 16
_MIN_ID = -(2**63)


def winnow(text: Column, k: int = KGRAM_WORDS, window: int = WINDOW_SIZE) -> Column:
    """Return a text's fingerprint as an ordered array of ``(position, hash)`` structs.

    ``position`` is the index of the k-gram's first word. Case, punctuation and whitespace are
    ignored. Hashes are compared by their upper 33 bits, and ties select the rightmost. A text with
    fewer than ``k`` words forms one k-gram, and fewer than ``window`` k-grams form one window. Null
    text or text without words yields an empty array.
    """
    if not (0 < k <= 64 and window > 0):
        raise ValueError("k must be from 1 to 64, and window positive")
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    kgram_hashes = _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: _rolling_hashes(word_hashes, k),
    )
    return _let(kgram_hashes, lambda hashes: _window_minima(hashes, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs, with hexadecimal hashes."""
    formatted = F.transform(
        fingerprint, lambda m: F.concat_ws(":", m["position"], F.hex(m["hash"]))
    )
    return F.array_join(formatted, " ")


def fingerprint_documents(
    docs: DataFrame, k: int = KGRAM_WORDS, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add a ``marks`` column with each text's :func:`winnow` fingerprint, without a shuffle.

    The package's conventions for edge-case rows and columns apply.
    """
    working_df = make_working_copy(docs).withColumn(
        "marks", winnow(F.col("text"), k, window)
    )
    return with_result_columns(docs, working_df, ["marks"])


def fingerprint_neighbours(
    docs: DataFrame, k: int = KGRAM_WORDS, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add each document's ``marks``, plus ``next_text`` and ``next_marks`` from the next document.

    Useful for comparing successive versions or crawls. Documents are ordered by descending
    ``doc_id`` with nulls last and ties broken by text, and the last wraps around to the first.
    Texts are shuffled once, bucketed by ID range, and only the first document of each bucket is
    replicated to a second bucket. The package's conventions for edge-case rows and columns apply.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_ID))
    working_df = make_working_copy(docs).withColumn("place", sort_key)
    boundaries = _sample_slice_boundaries(working_df)
    boundary_array = F.from_json(F.lit(str(boundaries)), "array<long>")
    slice_index = _count_smaller(boundary_array, len(boundaries), F.col("place"))
    is_boundary = F.get(boundary_array, F.col("own")) == F.col("place")

    sort_cols = ["guest", F.desc("place"), "text"]
    slice_window = Window.partitionBy("slice").orderBy(*sort_cols)
    working_df = (
        working_df.withColumn("own", slice_index)
        .withColumn("guest", F.explode(F.sequence(F.lit(0), is_boundary.cast("int"))))
        .withColumn("slice", (F.col("own") + F.col("guest")) % len(boundaries))
        .repartition("slice")
        .sortWithinPartitions("slice", *sort_cols)
        .withColumn("marks", winnow(F.col("text"), k, window))
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(slice_window)
                for name in ("text", "marks")
            }
        )
        .where(F.col("guest") == 0)
    )
    return with_result_columns(docs, working_df, ["marks", "next_text", "next_marks"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), body)[0]


def _rolling_hashes(hashes: Column, k: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of each k-gram in closed form.

    Advancing by one word rotates the hash by one bit, so each word's hash is rotated by its
    distance from the end of the k-gram. The closed form is needed because array functions carry no
    state between elements.
    """

    def rotate_left(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )

    def hash_kgram(first_hash: Column, start: Column) -> Column:
        word_hashes = [
            first_hash,
            *(F.coalesce(F.get(hashes, start + i), F.lit(0)) for i in range(1, k)),
        ]
        terms = (
            rotate_left(word_hash, k - 1 - i) for i, word_hash in enumerate(word_hashes)
        )
        return reduce(Column.bitwiseXOR, terms)

    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - k + 1, F.lit(1))), hash_kgram
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct sliding-window minima as ``(position, hash)`` structs.

    The low bits of each hash are replaced by its inverted position, so a single minimum selects
    the hash, breaks ties to the right and records the position.
    """
    minima = F.transform(
        hashes, lambda value, index: value.bitwiseOR(_POSITION_MASK) - index
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = _widen_minima(minima, step)
        width = width + step
    n_windows = F.greatest(F.size(hashes) - window + 1, F.lit(1))

    def decode_mark(packed_min: Column) -> Column:
        position = (_POSITION_MASK - packed_min.bitwiseAND(_POSITION_MASK)).cast("int")
        return F.struct(
            position.alias("position"), F.get(hashes, position).alias("hash")
        )

    return F.transform(F.array_distinct(F.slice(minima, 1, n_windows)), decode_mark)


def _widen_minima(minima: Column, step: int) -> Column:
    return _let(
        minima,
        lambda arr: F.transform(
            arr, lambda value, i: F.least(value, F.get(arr, i + step))
        ),
    )


def _sample_slice_boundaries(df: DataFrame) -> list[int]:
    """Return sorted range bounds: a few sampled keys per shuffle partition, plus the maximum."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64("place")
    samples = df.groupBy(
        F.pmod(key_hash, F.lit(_SLICES_PER_PARTITION * n_partitions))
    ).agg(F.min_by("place", key_hash).alias("random"), F.max("place").alias("greatest"))
    boundaries = samples.agg(
        F.array_append(F.collect_list("random"), F.max("greatest"))
    ).first()[0]
    return sorted(
        {_MIN_ID if boundary is None else boundary for boundary in boundaries}
    )


def _count_smaller(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)
