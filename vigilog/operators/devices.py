"""Device and platform details of attacking clients, parsed from the log's user agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.functions.devices import parse_user_agent
from vigilog.relational.columns import compute_once
from vigilog.relational.ranking import share_of_group


def extract_device_fields(log: DataFrame) -> DataFrame:
    """Parse each record's user agent into product, version, platform list and trailing tokens."""
    fields = parse_user_agent(F.col("device_info"))
    return log.select("row_id", *(field.alias(name) for name, field in fields.items()))


def count_platforms_by_class(log: DataFrame) -> DataFrame:
    """Count records and distinct sources per client product, main platform and attack type."""
    fields = parse_user_agent(F.col("device_info"))
    group_keys = ["product", "main_platform", "attack_type"]
    return (
        compute_once(
            log, product=fields["product"], main_platform=fields["platform"][0]
        )
        .dropna(subset=["attack_type", "product"])
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n"), F.count_distinct("source_ip").alias("n_sources"))
        .withColumn("share", share_of_group("n", "product", "main_platform"))
    )
