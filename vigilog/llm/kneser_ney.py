"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) as joins of count tables.

Symbols are bytes, and each n-gram is encoded as a big-endian integer. At most 256 rows therefore
share a context or a suffix, so none of the windows or joins here can be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilog.workspace import materialize

N_SYMBOLS = 256
MAX_ORDER = 7
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def with_smoothed_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add the conditional ``probability`` of each ``gram``'s last byte given its preceding bytes.

    ``counts`` has one row per n-gram of ``order`` bytes, with its ``count`` in the training text.
    N-grams included only for scoring have a count of 0 and do not affect the model.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    count_tables = [counts.withColumn("order", F.lit(order))]
    for lower_order in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct bytes preceding an n-gram.
        by_suffix = count_tables[-1].groupBy(
            (F.col("gram") % N_SYMBOLS**lower_order).alias("gram")
        )
        continuation_counts = by_suffix.agg(
            F.count_if(F.col("count") > 0).alias("count")
        )
        count_tables.append(continuation_counts.withColumn("order", F.lit(lower_order)))
    ngrams = materialize(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), count_tables)
    )

    count_of_counts = ngrams.groupBy("order").agg(
        *(F.count_if(F.col("count") == n) for n in range(1, 5))
    )
    discounts = {
        row[0]: estimate_discounts(row[1:]) for row in count_of_counts.collect()
    }
    lower_order_probs = None
    for current_order in range(1, order + 1):
        discounted = _apply_discounts(
            ngrams.where(F.col("order") == current_order), discounts.get(current_order)
        )
        if lower_order_probs is None:
            discounted = discounted.withColumn("below", F.lit(1 / N_SYMBOLS))
        else:
            suffix = F.col("gram") % N_SYMBOLS ** (current_order - 1)
            discounted = discounted.withColumn("suffix", suffix).join(
                lower_order_probs.hint("merge"), "suffix"
            )
        scored = discounted.withColumn(
            "probability", F.col("kept") + F.col("freed") * F.col("below")
        )
        lower_order_probs = scored.select("gram", "probability").toDF("suffix", "below")
    return scored.select(*counts.columns, "probability")


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts 1 through 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    base_discount = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        n - (n + 1) * base_discount * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    ]
    return tuple(discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _apply_discounts(ngrams: DataFrame, discounts: Sequence[float] | None) -> DataFrame:
    """Add the discounted probability (``kept``) and the context's backoff weight (``freed``)."""
    discount_by_count = F.lit([0.0, *(discounts or FALLBACK_DISCOUNTS)])
    discount = F.get(discount_by_count, F.least("count", F.lit(3)).cast("int"))
    context_window = Window.partitionBy("context")
    context_total = F.sum("count").over(context_window)
    return ngrams.withColumn("context", F.shiftright("gram", 8)).withColumns(
        {
            "kept": F.coalesce(
                F.try_divide(F.col("count") - discount, context_total), F.lit(0.0)
            ),
            "freed": F.coalesce(
                F.try_divide(F.sum(discount).over(context_window), context_total),
                F.lit(1.0),
            ),
        }
    )
