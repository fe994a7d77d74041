"""Geocode each record's reported location against the cleaned gazetteer.

Every lookup is unique on its join key, so geocoding never adds or removes a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.locations import city_token, split_location
from vigilog.operators.gazetteer import build_all_names, population_desc_order
from vigilog.relational.columns import (
    explode_variants,
    replace_columns,
    union_by_name,
    total,
)
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import (
    deduplicate_by_key,
    share_of_group,
    top_k_per_group,
)
from vigilog.workspace import materialize

UNRESOLVED = "unresolved"


def _coordinate_columns() -> list[Column]:
    return [F.col("lat").alias("geo_lat"), F.col("lon").alias("geo_lon")]


def match_city(
    rows: DataFrame,
    names: LookupTable,
    *fields: Column | str,
    spread_by: Sequence[str] = ("row_id",),
    **options: object,
) -> DataFrame:
    """Add ``fields`` from the entry in ``names`` that exactly matches the reported city.

    ``options`` are passed to :meth:`LookupTable.attach`.
    """
    join_keys = {"name": city_token(F.col("geo_location"))}
    return names.select("name", *fields).attach(
        rows, join_keys, spread_by=spread_by, **options
    )


def geocode(log: DataFrame, names: LookupTable, *fields: str) -> DataFrame:
    """Insert the reported city's ``geo_lat`` and ``geo_lon`` before ``geo_location``.

    The reported state is ignored because it is often wrong. Extra place ``fields`` are appended.
    """
    place_lookup = names.select("name", *_coordinate_columns(), *fields)
    matched = place_lookup.attach_to_wide(
        log, "name", city_token(F.col("geo_location")), ["row_id"]
    )
    return replace_columns(
        matched, {"geo_location": ["geo_lat", "geo_lon", "geo_location"]}
    )


def unresolved(geocoded: DataFrame) -> DataFrame:
    """Return the records without coordinates."""
    return geocoded.where(F.col("geo_lat").isNull())


def _match(strategy: Column | str) -> Column:
    return F.struct(
        F.lit(strategy).alias("matched_by"),
        "geonameid",
        "state",
        *_coordinate_columns(),
    )


def _coalesce_matches(rows: DataFrame, *match_columns: str) -> DataFrame:
    """Replace the struct columns ``match_columns`` with the fields of the first non-null one."""
    return (
        rows.withColumn("_match", F.coalesce(*match_columns))
        .select("*", "_match.*")
        .drop("_match", *match_columns)
        .fillna({"matched_by": UNRESOLVED})
    )


def _build_city_state_lookup(gazetteer: DataFrame) -> LookupTable:
    """Build a lookup keyed on both (name, state) and (state, name), so one join covers both."""
    name, state = F.col("name"), F.col("state")
    key_variants = explode_variants(
        [
            {"first": name, "second": state, "by_pair": _match("city_state")},
            {"first": state, "second": name, "by_pair": _match("swapped")},
        ]
    )
    pairs = gazetteer.dropna(subset="state").select(key_variants)
    pairs = deduplicate_by_key(
        pairs, ["first", "second"], [F.col("by_pair.matched_by") == "swapped"]
    )
    return LookupTable.stored(pairs)


def _match_city_state(
    rows: DataFrame, pairs: LookupTable, spread_by: Sequence[str], **options: object
) -> DataFrame:
    """Join on both parts of the reported location and add the match as ``by_pair``."""
    first, second = split_location(F.col("geo_location"))
    return pairs.attach(
        rows, {"first": first, "second": second}, spread_by=spread_by, **options
    )


def geocode_city_state(log: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match on city and state in either order, recording the order in ``matched_by``."""
    return _coalesce_matches(
        _match_city_state(log, _build_city_state_lookup(gazetteer), ["row_id"]),
        "by_pair",
    )


def geocode_cascade(
    log: DataFrame, gazetteer: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Match on city and state, falling back to swapped order, city, alias, then historic name."""
    is_alias = F.col("origin") != "primary"
    strategy = (
        F.when(~is_alias, "city").when(F.col("historic"), "historic").otherwise("alias")
    )
    best_matches = deduplicate_by_key(
        build_all_names(gazetteer, aliases),
        ["name"],
        [is_alias, "historic", *population_desc_order()],
    )
    names = LookupTable.stored(
        best_matches.select("name", _match(strategy).alias("by_name"))
    )
    pairs = _build_city_state_lookup(gazetteer)
    if pairs.fits_broadcast and names.fits_broadcast:
        return _match_with_fallbacks(log, pairs, names, ["row_id"], traffic=log)
    return _match_with_hot_key_broadcast(log, pairs, names)


def _match_with_fallbacks(
    rows: DataFrame,
    pairs: LookupTable,
    names: LookupTable,
    spread_by: Sequence[str],
    traffic: DataFrame,
) -> DataFrame:
    """Add the best match. Hot keys are counted in ``traffic``, so the first join runs only once."""
    options = {"spread_by": spread_by, "traffic": traffic, "avoid_sort": True}
    matched = match_city(
        _match_city_state(rows, pairs, **options), names, "by_name", **options
    )
    return _coalesce_matches(matched, "by_pair", "by_name")


def _match_with_hot_key_broadcast(
    log: DataFrame, pairs: LookupTable, names: LookupTable
) -> DataFrame:
    """Match like :func:`_match_with_fallbacks` when the lookups are too large to broadcast.

    The most frequent locations are resolved once each, and the results are broadcast. Only the
    records with other locations go through a shuffle join with the lookups.
    """
    with_location = log.dropna(subset="geo_location")
    counts = materialize(
        with_location.groupBy("geo_location").agg(F.count("*").alias("n"))
    )
    hot_keys, cold_keys = LookupTable.most_frequent(counts, "n")
    if not hot_keys.n_bytes:
        return _match_with_fallbacks(log, pairs, names, ["row_id"], traffic=log)

    broadcast_result = (
        _build_resolved_lookup(hot_keys, pairs, names)
        .attach(log, ["geo_location"], spread_by=["row_id"])
        .where(F.col("matched_by").isNotNull() | F.col("geo_location").isNull())
        .fillna({"matched_by": UNRESOLVED})
    )
    if cold_keys.isEmpty():
        return broadcast_result
    # Many rare locations can share a city. Detect that skew from the counts to avoid rescanning the log.
    repeated = F.array_repeat("geo_location", F.col("n").cast("int"))
    traffic = cold_keys.select(F.explode(repeated).alias("geo_location"))
    cold_rows = hot_keys.attach(with_location, ["geo_location"], "left_anti")
    return broadcast_result.union(
        _match_with_fallbacks(cold_rows, pairs, names, ["row_id"], traffic)
    )


def _build_resolved_lookup(
    locations: LookupTable, pairs: LookupTable, names: LookupTable
) -> LookupTable:
    """Resolve a small set of ``locations``, pruning the lookups by semi-join to avoid shuffling them."""
    first, second = split_location(F.col("geo_location"))
    city = city_token(F.col("geo_location"))
    location_keys = locations.select(
        first.alias("first"), second.alias("second"), city.alias("name")
    )
    pruned_pairs = LookupTable.stored(
        location_keys.attach(pairs.table, ["first", "second"], "left_semi")
    )
    pruned_names = LookupTable.stored(
        location_keys.attach(names.table, ["name"], "left_semi")
    )
    # Materialize between the joins so that no task holds both lookups in memory.
    pair_matches = materialize(
        _match_city_state(locations.table, pruned_pairs, ["geo_location"])
    )
    matched = match_city(
        pair_matches, pruned_names, "by_name", spread_by=["geo_location"]
    )
    return LookupTable.stored(_coalesce_matches(matched, "by_pair", "by_name"))


def resolve_location_origins(log: DataFrame, names: LookupTable) -> DataFrame:
    """Return each distinct location with its record count ``n``, ``city`` and match ``origin``."""
    locations = log.groupBy("geo_location").agg(F.count("*").alias("n"))
    matched = match_city(locations, names, "origin", spread_by=["geo_location"])
    return matched.withColumn("city", city_token(F.col("geo_location")))


def coverage(log: DataFrame, gazetteer: DataFrame, names: LookupTable) -> DataFrame:
    """Count the records and cities each strategy leaves unresolved, in one scan of the log."""
    origin = F.col("origin")
    is_missing = F.col("missing")
    miss_conditions = {
        "city_state": F.col("by_pair").isNull(),
        "city": ~origin.eqNullSafe("primary"),
        "city_and_alias": origin.isNull(),
    }
    lookup_tables = {
        "city_state": gazetteer.dropna(subset="state"),
        "city": names.table.where(origin == "primary"),
        "city_and_alias": names.table,
    }
    pair_matches = _match_city_state(
        resolve_location_origins(log, names),
        _build_city_state_lookup(gazetteer),
        ["geo_location"],
    )
    outcomes = pair_matches.select(
        explode_variants(
            {"strategy": name, "missing": condition}
            for name, condition in miss_conditions.items()
        ),
        "city",
        "n",
    )
    lookup_sizes = (
        table.agg(F.lit(name).alias("strategy"), F.count("*").alias("lookup_size"))
        for name, table in lookup_tables.items()
    )
    n_records = total("n")
    n_missing = total(F.when(is_missing, F.col("n")))
    return (
        union_by_name([outcomes, *lookup_sizes])
        .groupBy("strategy")
        .agg(
            n_records.alias("n_records"),
            n_missing.alias("n_missing"),
            F.try_divide(100 * n_missing, n_records).alias("pct_missing"),
            F.count_distinct(F.when(is_missing, F.col("city"))).alias(
                "n_missing_cities"
            ),
            F.max("lookup_size").alias("lookup_size"),
        )
    )


def find_top_unresolved(log: DataFrame, names: LookupTable, k: int = 30) -> DataFrame:
    """Return the ``k`` most frequent unresolved cities (with and without aliases) and full locations."""
    origin, city = F.col("origin"), F.col("city")
    items_by_list = {
        "city_before_aliases": F.when(~origin.eqNullSafe("primary"), city),
        "city": F.when(origin.isNull(), city),
        "location": F.when(origin.isNull(), F.col("geo_location")),
    }
    unresolved_counts = (
        resolve_location_origins(log, names)
        .select(
            explode_variants(
                {"list_name": name, "item": item}
                for name, item in items_by_list.items()
            ),
            "n",
        )
        .dropna(subset="item")
        .groupBy("list_name", "item")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_k_per_group(
        unresolved_counts, ["list_name"], [F.desc("n"), "item"], k, "miss_rank"
    )
    return ranked.select("list_name", "miss_rank", "item", "n")


def count_attacks_by_state(log: DataFrame, names: LookupTable) -> DataFrame:
    """Count resolved records and reported-state conflicts per matched state and attack type."""
    _, reported_state = split_location(F.col("geo_location"))
    attack_counts = log.groupBy("geo_location", "attack_type").agg(
        F.count("*").alias("n"), F.count_if(F.col("severity") == "High").alias("n_high")
    )
    return (
        match_city(
            attack_counts, names, "geonameid", "state", spread_by=["geo_location"]
        )
        .where(F.col("geonameid").isNotNull())
        .groupBy("state", "attack_type")
        .agg(
            F.sum("n").alias("n"),
            F.count_distinct("geonameid").alias("n_places"),
            F.sum("n_high").alias("n_high"),
            total(F.when(reported_state != F.col("state"), F.col("n"))).alias(
                "n_state_conflicts"
            ),
        )
        .withColumn("share_of_state", share_of_group("n", "state"))
    )
