"""Queries for the feature table and the crosstabs and flow diagrams derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators import crosstab, features, flows, geoip, patterns, profile
from vigilog.operators.flows import FLOW_ATTRIBUTES, TOP_COUNTRIES
from vigilog.queries.lookups import range_index
from vigilog.sources.tables import load


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocated and encoded attack log, excluding account names."""
    return features.build_feature_table(
        load(spark, data_dir, "attack_log"), range_index(spark, data_dir)
    )


def encoded_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled share of each flag and code value, including unset flags."""
    encoded_df = features.encode(load(spark, data_dir, "attack_log"))
    return profile.category_shares(
        encoded_df, list(features.CODE_LABELS), features.CODE_LABELS
    )


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate port flags and protocol by attack type, and log source by firewall flag."""
    return crosstab.build_percent_crosstabs(
        features.encode(load(spark, data_dir, "attack_log"))
    )


def _load_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    log_df = load(spark, data_dir, "attack_log")
    return features.build_feature_subset(log_df, range_index(spark, data_dir), columns)


def feature_crosstab(
    spark: SparkSession,
    data_dir: str,
    rows: str = "attack_type",
    columns: str = "action_taken",
    min_count: int = 0,
) -> DataFrame:
    """Cross-tabulate any two feature columns as percentages of the grand total.

    For high-cardinality columns, set ``min_count`` to 1 or more to drop cells below that count.
    """
    features_df = _load_features(spark, data_dir, rows, columns)
    return crosstab.build_percent_crosstabs(
        features_df, {"chosen": (rows, columns)}, min_count
    ).drop("crosstab")


def crosstab_residuals(
    spark: SparkSession,
    data_dir: str,
    rows: str = "attack_type",
    columns: str = "source_ip",
) -> DataFrame:
    """Return cell residuals (observed vs. expected counts) for a crosstab of any cardinality."""
    return crosstab.compute_cell_residuals(
        _load_features(spark, data_dir, rows, columns), rows, columns
    )


def top_countries(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Return each record's source, proxy and destination country.

    Countries outside the ``k`` most frequent for their role are bucketed as ``other``.
    """
    countries_df = _load_features(spark, data_dir, "row_id", *flows.COUNTRY_PATH)
    return flows.bucket_rare_values(countries_df, flows.COUNTRY_PATH, k)


def _build_country_flow(
    spark: SparkSession, data_dir: str, k: int
) -> flows.CountryFlow:
    log_df = load(spark, data_dir, "attack_log")
    geoip_index = range_index(spark, data_dir)
    return flows.CountryFlow(
        geoip.locate_roles(log_df, geoip_index, fields=["country"]), k
    )


def country_paths(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Count records per path from source through proxy to destination country."""
    return _build_country_flow(spark, data_dir, k).paths()


def country_flow_nodes(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the nodes of the country flow diagram with their IDs."""
    return _build_country_flow(spark, data_dir, k).nodes()


def country_flow_links(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the weighted links of the country flow diagram."""
    return _build_country_flow(spark, data_dir, k).links()


def _load_attributes(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> DataFrame:
    return _load_features(spark, data_dir, *attributes, "attack_type")


def attribute_crosstab(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = FLOW_ATTRIBUTES,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Count records by attack type for every observed combination of attribute values."""
    records_df = flows.prepare_flow_records(
        _load_attributes(spark, data_dir, attributes), attributes, k
    )
    return crosstab.count_by_class(records_df, attributes)


def attribute_flow_nodes(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = FLOW_ATTRIBUTES,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Return the nodes of the attribute flow diagram with their IDs."""
    return flows.AttributeFlow(
        _load_attributes(spark, data_dir, attributes), attributes, k
    ).nodes()


def attribute_flow_links(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = FLOW_ATTRIBUTES,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Return the weighted links of the attribute flow diagram, which ends at the attack type."""
    return flows.AttributeFlow(
        _load_attributes(spark, data_dir, attributes), attributes, k
    ).links()


def attribute_class_association(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = FLOW_ATTRIBUTES,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Measure each attribute's association with attack type, to help select which to plot."""
    records_df = flows.prepare_flow_records(
        _load_attributes(spark, data_dir, attributes), attributes, k
    )
    return crosstab.compute_class_association(records_df, attributes)


def frequent_attack_patterns(
    spark: SparkSession,
    data_dir: str,
    min_support: float = patterns.MIN_SUPPORT,
    attributes: Sequence[str] = FLOW_ATTRIBUTES,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Mine frequent attribute patterns, with confidence and lift for their top attack type."""
    records_df = flows.prepare_flow_records(
        _load_attributes(spark, data_dir, attributes), attributes, k
    )
    return patterns.mine_frequent_patterns(records_df, attributes, min_support)


def telling_attack_patterns(
    spark: SparkSession,
    data_dir: str,
    min_support: float = patterns.MIN_SUPPORT,
    min_improvement: float = patterns.MIN_IMPROVEMENT,
    attributes: Sequence[str] = FLOW_ATTRIBUTES,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Mine frequent patterns with higher confidence for an attack type than any sub-pattern."""
    records_df = flows.prepare_flow_records(
        _load_attributes(spark, data_dir, attributes), attributes, k
    )
    return patterns.mine_discriminative_patterns(
        records_df, attributes, min_support, min_improvement
    )
