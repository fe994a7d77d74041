"""Mine frequent combinations of attribute values and the attack types associated with them.

Uses Apriori (Agrawal and Srikant, 1994): patterns grow by one item per level, and a candidate is
only counted if all its subsets are frequent. To avoid rescanning the records, they are encoded once
as blocks of bitmaps with one bit per record and frequent item, so support is counted 64 records at
a time. Candidates are generated and pruned with joins, then joined to the blocks in batches.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.encoding import map_values
from vigilog.relational.columns import explode_variants, union_by_name, total
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import ATTACK_TYPES
from vigilog.workspace import materialize, materialize_summary

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SUPPORT = 0.05
MIN_IMPROVEMENT = 0.02

_BLOCK_BITS = 2**23
_PATTERNS_PER_BATCH = 2**10
_WORDS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class _ItemIndex:
    """Frequent items, with ids in attribute and value order. A pattern is an array of item ids."""

    attributes: list[int]
    values: list[str]

    def numbers_of(self, attribute: int) -> dict[str, int]:
        pairs = enumerate(zip(self.attributes, self.values))
        return {
            value: item
            for item, (item_attribute, value) in pairs
            if item_attribute == attribute
        }

    def attribute(self, item: Column) -> Column:
        return F.get(F.lit(self.attributes).cast("array<int>"), item)

    def value_in(self, pattern: Column, attribute: int) -> Column:
        item = F.get(
            F.filter(pattern, lambda item_id: self.attribute(item_id) == attribute), 0
        )
        return F.get(F.lit(self.values).cast("array<string>"), item)


def mine_frequent_patterns(
    records: DataFrame,
    attributes: Sequence[str],
    min_support: float = MIN_SUPPORT,
    classes: Sequence[str] = ATTACK_TYPES,
) -> DataFrame:
    """Return every combination of attribute values whose support is at least ``min_support``.

    Only records whose ``attack_type`` is in ``classes`` are counted. Nulls are not items, but their
    records still count. The output has a column per attribute, null if it is not in the pattern,
    followed by ``n_attributes``, the record count ``n``, the count per class, the most common class
    ``top_type`` (ties broken by name), its share of the matching records (``confidence``), and
    ``lift``: the confidence divided by the class's share of all records.
    """
    items, class_sizes, levels = _run_apriori(records, attributes, min_support, classes)
    decoded_columns = _decode_items(records, attributes, items)
    return union_by_name(levels).select(
        *decoded_columns, *_pattern_metrics(classes, class_sizes)
    )


def mine_discriminative_patterns(
    records: DataFrame,
    attributes: Sequence[str],
    min_support: float = MIN_SUPPORT,
    min_improvement: float = MIN_IMPROVEMENT,
    classes: Sequence[str] = ATTACK_TYPES,
) -> DataFrame:
    """Return the frequent patterns that predict their class better than any proper subset does.

    Most results of :func:`mine_frequent_patterns` just add uninformative items to a predictive
    pattern. ``improvement`` is a pattern's ``confidence`` minus the highest confidence for its
    ``top_type`` among its proper subsets, including the empty set (Bayardo, Agrawal and Gunopulos,
    "Constraint-based rule mining in large, dense databases", 1999). Patterns below
    ``min_improvement`` are dropped.
    """
    items, class_sizes, levels = _run_apriori(records, attributes, min_support, classes)
    n_records = max(1, sum(class_sizes.values()))
    priors = [class_sizes.get(name, 0) / n_records for name in classes]
    decoded_columns = _decode_items(records, attributes, items)
    label = F.array_position(F.lit(list(classes)), F.col("top_type")).cast("int") - 1
    return (
        union_by_name(_with_best_subset_confidence(levels, priors))
        .select(
            *decoded_columns, *_pattern_metrics(classes, class_sizes), "best_of_parts"
        )
        .withColumn("improvement", F.col("confidence") - F.get("best_of_parts", label))
        .where(F.col("improvement") >= min_improvement)
        .drop("best_of_parts")
    )


def _run_apriori(
    records: DataFrame,
    attributes: Sequence[str],
    min_support: float,
    classes: Sequence[str],
) -> tuple[_ItemIndex, dict[str, int], Iterator[DataFrame]]:
    """Return the item index, the class sizes and the levels from :func:`_iter_frequent_levels`."""
    if not attributes or not 0 <= min_support <= 1:
        raise ValueError("choose at least one attribute, and a support from 0 to 1")
    string_columns = [
        F.col(name).cast("string") for name in (*attributes, "attack_type")
    ]
    labeled_records = records.where(F.col("attack_type").isin(*classes))
    values = explode_variants(
        {"attribute": i, "value": column} for i, column in enumerate(string_columns)
    )
    counts = materialize_summary(
        labeled_records.select(values).dropna().groupBy("attribute", "value").count()
    )

    is_class = F.col("attribute") == len(attributes)
    class_sizes = dict(counts.where(is_class).drop("attribute").collect())
    min_count = max(
        1, math.ceil(Fraction(str(min_support)) * sum(class_sizes.values()))
    )
    # The collected result is bounded: each attribute has at most 1 / min_support frequent values.
    frequent = sorted(counts.where(~is_class & (F.col("count") >= min_count)).collect())
    items = _ItemIndex(
        [row.attribute for row in frequent], [row.value for row in frequent]
    )

    blocks = materialize(
        _build_bitmaps(labeled_records, string_columns, items, classes)
    )
    return (
        items,
        class_sizes,
        _iter_frequent_levels(blocks, items, min_count, len(classes)),
    )


def _decode_items(
    records: DataFrame, attributes: Sequence[str], items: _ItemIndex
) -> list[Column]:
    return [
        items.value_in(F.col("items"), i)
        .cast(records.schema[name].dataType)
        .alias(name)
        for i, name in enumerate(attributes)
    ]


def _with_best_subset_confidence(
    levels: Iterator[DataFrame], priors: list[float]
) -> Iterator[DataFrame]:
    """Add ``best_of_parts``, the highest confidence per class among a pattern's proper subsets.

    Maxima propagate from level to level, so a pattern of ``k`` items joins to ``k`` subsets instead
    of all ``2^k``. The join fan-out per subset is bounded by the number of items.
    """
    scored = next(levels).withColumn("best_of_parts", F.lit(priors))
    yield scored
    best = F.zip_with(
        "by_class",
        "best_of_parts",
        lambda n, subset_max: F.greatest(n / F.col("n"), subset_max),
    )
    subsets = F.transform("items", lambda item: F.array_remove("items", item))
    maxima = F.array(*(F.max(F.col("best")[label]) for label in range(len(priors))))
    for level in levels:
        previous_level = scored.select("items", best).toDF("part", "best")
        scored = materialize_summary(
            level.withColumn("part", F.explode(subsets))
            .join(previous_level.hint("merge"), "part")
            .groupBy(level.columns)
            .agg(maxima.alias("best_of_parts"))
        )
        yield scored


def _build_bitmaps(
    records: DataFrame,
    string_columns: Sequence[Column],
    items: _ItemIndex,
    classes: Sequence[str],
) -> DataFrame:
    """Encode records as blocks, each with one class ``label`` and a bitmap per item in ``bits``."""
    item_ids = [
        map_values(string_columns[i], items.numbers_of(i))
        for i in sorted(set(items.attributes))
    ]
    label = F.array_position(F.lit(list(classes)), F.col("attack_type")).cast("int") - 1
    encoded = records.select(
        label.alias("label"), F.array(*item_ids).cast("array<int>").alias("items")
    )
    blocks = encoded.mapInArrow(
        partial(_pack_bitmaps, len(items.values)), "label int, bits binary"
    )
    return blocks.repartition(
        int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _iter_frequent_levels(
    blocks: DataFrame, items: _ItemIndex, min_count: int, n_classes: int
) -> Iterator[DataFrame]:
    """Yield the frequent patterns of each size, with ``items``, ``n`` and ``by_class`` counts."""
    singletons = blocks.sparkSession.range(len(items.values), numPartitions=1)
    candidates = singletons.select(F.array(F.col("id").cast("int")).alias("items"))
    size, n_frequent = 1, len(items.values)
    while True:
        counts = _count(blocks, candidates, len(items.values), n_classes, n_frequent)
        frequent = materialize_summary(counts.where(F.col("n") >= min_count))
        yield frequent
        n_frequent = frequent.count()
        if n_frequent <= size:
            return
        candidates = _generate_candidates(frequent.select("items"), size, items)
        size = size + 1


def _generate_candidates(
    frequent: DataFrame, size: int, items: _ItemIndex
) -> DataFrame:
    """Generate patterns of ``size + 1`` items whose ``size``-item subsets are all ``frequent``."""
    split_patterns = frequent.select(
        F.slice("items", 1, size - 1), F.element_at("items", size)
    )
    joined = (
        split_patterns.toDF("stem", "a")
        .join(split_patterns.toDF("stem", "b").hint("merge"), "stem")
        .where(items.attribute(F.col("a")) < items.attribute(F.col("b")))
        .select("stem", F.concat("stem", F.array("a", "b")).alias("items"))
    )
    if size == 1:
        return joined.select("items")
    subset = F.array_remove("items", F.col("left_out")).alias("part")
    return (
        joined.withColumn("left_out", F.explode("stem"))
        .select("items", subset)
        .join(frequent.toDF("part").hint("merge"), "part", "left_semi")
        .groupBy("items")
        .count()
        .where(F.col("count") == size - 1)
        .select("items")
    )


def _count(
    blocks: DataFrame,
    candidates: DataFrame,
    n_items: int,
    n_classes: int,
    n_previous: int,
) -> DataFrame:
    """Count each candidate's support across all blocks, in total and per class.

    ``n_previous``, the number of patterns in the previous level, sets the number of batches.
    """

    def count_matches(bits: pa.Array, batches: pa.Array) -> pa.Array:
        pairs = zip(bits, batches)
        counts = (
            _count_support(block.as_buffer(), batch.values, n_items)
            for block, batch in pairs
        )
        return pa.array(counts, pa.list_(pa.int64()))

    n_batches = 1 + n_previous // _PATTERNS_PER_BATCH
    batches = (
        candidates.groupBy(F.pmod(F.hash("items"), F.lit(n_batches)))
        .agg(F.collect_list("items").alias("items"))
        .select("items", F.explode(F.lit(list(range(n_classes)))).alias("label"))
    )
    by_class = (
        total(F.when(F.col("label") == label, F.col("n"))) for label in range(n_classes)
    )
    return (
        LookupTable.stored(batches)
        .attach(blocks, ["label"], "inner", spread_by=["bits"])
        .withColumn("n", F.arrow_udf(count_matches, "array<long>")("bits", "items"))
        .select("label", F.inline_outer(F.arrays_zip("items", "n")))
        .groupBy("items")
        .agg(F.sum("n").alias("n"), F.array(*by_class).alias("by_class"))
    )


def _pattern_metrics(
    classes: Sequence[str], class_sizes: Mapping[str, int]
) -> list[Column]:
    counts = {name: F.col("by_class")[label] for label, name in enumerate(classes)}
    n_records = max(1, sum(class_sizes.values()))
    class_stats = (
        F.struct(
            (-n).alias("fewest"),
            F.lit(name).alias("name"),
            F.lit(class_sizes.get(name, 0) / n_records).alias("share"),
        )
        for name, n in counts.items()
    )
    top_class = F.array_min(F.array(*class_stats))
    confidence = -top_class["fewest"] / F.col("n")
    return [
        F.size("items").alias("n_attributes"),
        F.col("n"),
        *(n.alias(f"n_{name.lower()}") for name, n in counts.items()),
        top_class["name"].alias("top_type"),
        confidence.alias("confidence"),
        (confidence / top_class["share"]).alias("lift"),
    ]


def _pack_bitmaps(
    n_items: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_blocks(records: pa.Table) -> Iterator[pa.RecordBatch]:
        labels = records["label"].to_numpy()
        items = (
            records["items"].combine_chunks().flatten().fill_null(n_items).to_numpy()
        )
        for label in np.unique(labels):
            class_items = items.reshape(len(labels), -1)[labels == label]
            flags = np.zeros((n_items + 1, 64 * math.ceil(len(class_items) / 64)), bool)
            flags[class_items, np.arange(len(class_items))[:, None]] = True
            bits = np.packbits(flags[:n_items], axis=1).tobytes()
            yield pa.record_batch({"label": [label], "bits": [bits]})

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) * (n_items + 1) >= _BLOCK_BITS:
            yield from pack_blocks(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield from pack_blocks(pa.Table.from_batches(buffer))


def _count_support(bits: pa.Buffer, patterns: pa.Array, n_items: int) -> np.ndarray:
    bitmaps = np.frombuffer(bits, np.uint64).reshape(n_items, -1)
    items = patterns.flatten().to_numpy().reshape(len(patterns), -1)
    chunk_size = 1 + _WORDS_PER_CHUNK // bitmaps.shape[1]
    counts = []
    for start in range(0, len(items), chunk_size):
        first, *others = items[start : start + chunk_size].T
        matching = bitmaps[first]
        for column in others:
            matching &= bitmaps[column]
        counts.append(np.bitwise_count(matching).sum(axis=1, dtype=np.int64))
    return np.concatenate(counts)
