"""Nodes and links of flow (Sankey) diagrams through countries and record attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.functions.encoding import map_values
from vigilog.relational.columns import create_values_df, explode_variants, union_by_name
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import add_running_total, top_k_per_group
from vigilog.workspace import materialize_summary

OTHER = "other"
TOP_COUNTRIES = 10

# The stages of the country diagram with their labels, in the order in which nodes are numbered.
COUNTRY_STAGES = {
    "source_country": "SIP",
    "destination_country": "DIP",
    "proxy_country": "PIP",
}
COUNTRY_PATH = ("source_country", "proxy_country", "destination_country")
# The stages of the attribute diagram, from left to right.
FLOW_ATTRIBUTES = (
    "source_country",
    "destination_country",
    "source_port_ephemeral",
    "destination_port_ephemeral",
    "protocol",
    "packet_type_control",
    "traffic_type",
    "malware_indicators",
    "alert_trigger",
    "attack_signature_a",
    "action_taken",
    "severity",
    "network_segment",
    "firewall_logs",
    "ids_alerts",
    "log_source_firewall",
)


def find_top_values(
    df: DataFrame, columns: Sequence[str], k: int, weight: Column | int = 1
) -> DataFrame:
    """Return each string column's ``k`` most frequent values as ``stage``, ``value`` and ``rank``."""
    counts = (
        df.unpivot([F.lit(weight).alias("weight")], list(columns), "stage", "value")
        .dropna(subset="value")
        .groupBy("stage", "value")
        .agg(F.sum("weight").alias("n"))
    )
    return top_k_per_group(counts, ["stage"], [F.desc("n"), "value"], k, "rank").drop(
        "n"
    )


def bucket_rare_values(
    df: DataFrame,
    columns: Sequence[str],
    k: int = TOP_COUNTRIES,
    weight: Column | int = 1,
) -> DataFrame:
    """Replace all but each column's ``k`` most frequent values with ``other``, preserving nulls."""
    if not columns:
        return df
    top_rows = find_top_values(df, columns, k, weight).collect()  # k rows per column

    def bucket_column(name: str) -> Column:
        top_values = [row.value for row in top_rows if row.stage == name]
        return F.when(F.col(name).isin(top_values), F.col(name)).when(
            F.col(name).isNotNull(), OTHER
        )

    return df.withColumns({name: bucket_column(name) for name in columns})


def _hops(
    paths: DataFrame, stages: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Sum link weights between adjacent stages; ``complete`` flags paths with no null stage."""
    values = F.array(*(F.col(stage).cast("string") for stage in stages))
    is_complete = reduce(and_, (F.col(stage).isNotNull() for stage in stages))
    hop, names = F.col("hop"), F.lit(list(stages))
    return (
        paths.select(
            values.alias("values"),
            is_complete.alias("complete"),
            F.lit(weight).alias("n"),
        )
        .withColumn("hop", F.explode(F.sequence(F.lit(1), F.lit(len(stages) - 1))))
        .groupBy(
            hop,
            "complete",
            F.get("values", hop - 1).alias("source_value"),
            F.get("values", hop).alias("target_value"),
        )
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {"source_stage": F.get(names, hop - 1), "target_stage": F.get(names, hop)}
        )
    )


def _with_node_ids(hops: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in ("source", "target"):
        join_keys = [f"{side}_stage", f"{side}_value"]
        hops = hops.join(
            nodes.select("stage", "value", "node_id").toDF(*join_keys, f"{side}_node"),
            join_keys,
        )
    return hops


def _with_other_nodes(nodes: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Add an ``other`` node for each country stage in ``stages``."""
    stages_df = create_values_df(nodes.sparkSession, "stage", stages)
    country_stages = stages_df.where(F.col("stage").isin(*COUNTRY_STAGES))
    return union_by_name([nodes, country_stages.withColumn("value", F.lit(OTHER))])


class CountryFlow:
    """The flow from source through proxy to destination country.

    The geolocated log is scanned once and aggregated into counts per combination of countries.
    Countries are ranked over all records, before those with a null country are dropped.
    """

    def __init__(self, located: DataFrame, k: int = TOP_COUNTRIES) -> None:
        counts = located.groupBy(*COUNTRY_PATH).agg(F.count("*").alias("n"))
        self._counts = materialize_summary(counts)
        self._k = k

    def paths(self) -> DataFrame:
        """Count records per complete path, with rare countries bucketed into ``other``."""
        bucketed = bucket_rare_values(self._counts, COUNTRY_PATH, self._k, F.col("n"))
        return bucketed.dropna().groupBy(*COUNTRY_PATH).agg(F.sum("n").alias("n"))

    def nodes(self) -> DataFrame:
        """Return nodes numbered from 0 by stage and frequency. Each stage ends with ``other``."""
        return self._numbered().select(
            "node_id",
            map_values(F.col("stage"), COUNTRY_STAGES).alias("stage"),
            F.col("value").alias("country"),
            self._label("stage", "value").alias("label"),
        )

    def links(self) -> DataFrame:
        """Return the links between :meth:`nodes`, each with its record count ``n``."""
        hops = _hops(self.paths(), COUNTRY_PATH, F.col("n"))
        return _with_node_ids(hops, F.broadcast(self._numbered())).select(
            "source_node",
            "target_node",
            self._label("source_stage", "source_value").alias("source_label"),
            self._label("target_stage", "target_value").alias("target_label"),
            "n",
        )

    def _numbered(self) -> DataFrame:
        """Assign node IDs, returning at most ``k + 1`` rows for each of the three stages."""
        top_countries = find_top_values(self._counts, COUNTRY_PATH, self._k, F.col("n"))
        stage_order = F.array_position(F.lit(list(COUNTRY_STAGES)), F.col("stage"))
        position = F.row_number().over(
            Window.orderBy(stage_order, F.asc_nulls_last("rank"))
        )
        return _with_other_nodes(top_countries, COUNTRY_PATH).withColumn(
            "node_id", position - 1
        )

    @staticmethod
    def _label(stage_col: str, value_col: str) -> Column:
        return F.concat_ws(" ", map_values(F.col(stage_col), COUNTRY_STAGES), value_col)


def validate_attributes(attributes: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``attributes`` is empty or contains duplicates."""
    if not attributes or len(set(attributes)) < len(attributes):
        raise ValueError("choose at least one attribute, and none twice")


def prepare_flow_records(
    features: DataFrame,
    attributes: Sequence[str] = FLOW_ATTRIBUTES,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Select ``attributes`` and the attack type, with rare countries bucketed into ``other``."""
    validate_attributes(attributes)
    country_columns = [name for name in attributes if name in COUNTRY_STAGES]
    return bucket_rare_values(
        features.select(*attributes, "attack_type"), country_columns, k
    )


class AttributeFlow:
    """The flow through the selected feature columns, ending at the attack type.

    Records are counted per hop rather than per whole path, because nearly every path through
    many attributes is unique and would have to be shuffled. The input is scanned once: the hop
    counts are reused to rank countries over all records and to bucket the rare ones.
    """

    def __init__(
        self,
        features: DataFrame,
        attributes: Sequence[str] = FLOW_ATTRIBUTES,
        k: int = TOP_COUNTRIES,
    ) -> None:
        validate_attributes(attributes)
        stages = [*attributes, "attack_type"]
        counts = LookupTable.stored(_hops(features, stages))
        self._is_small = counts.fits_broadcast
        hops = counts.table.coalesce(1) if self._is_small else counts.table
        self._hops = self._folded(hops, k)
        self._nodes = self._number_nodes(stages)

    @staticmethod
    def _folded(hops: DataFrame, k: int) -> DataFrame:
        source_is_country = F.col("source_stage").isin(*COUNTRY_STAGES)
        outgoing_hops = hops.where(source_is_country).dropna(subset="source_value")
        totals = outgoing_hops.groupBy("source_stage", "source_value").agg(
            F.sum("n").alias("n")
        )
        ranked = top_k_per_group(
            totals, ["source_stage"], [F.desc("n"), "source_value"], k, "rank"
        )
        top_rows = ranked.collect()  # k rows per stage

        def bucket_column(side: str) -> Column:
            stage = F.col(f"{side}_stage")
            value = F.col(f"{side}_value")
            is_top_k = F.concat_ws(" ", stage, value).isin(
                [" ".join(row[:2]) for row in top_rows]
            )
            return F.when(stage.isin(*COUNTRY_STAGES) & ~is_top_k, OTHER).otherwise(
                value
            )

        return (
            hops.where("complete")
            .withColumns(
                {f"{side}_value": bucket_column(side) for side in ("source", "target")}
            )
            .groupBy(
                "hop", "source_stage", "source_value", "target_stage", "target_value"
            )
            .agg(F.sum("n").alias("n"))
        )

    def _number_nodes(self, stages: list[str]) -> DataFrame:
        endpoints = explode_variants(
            {"stage": F.col(f"{side}_stage"), "value": F.col(f"{side}_value")}
            for side in ("source", "target")
        )
        nodes = _with_other_nodes(self._hops.select(endpoints), stages).distinct()
        order = [F.array_position(F.lit(stages), F.col("stage")), F.col("value")]
        if self._is_small:
            position = F.row_number().over(Window.orderBy(*order))
            nodes = F.broadcast(nodes.withColumn("running", position))
        else:
            nodes = add_running_total(nodes, [], order, F.lit(1))
        return nodes.select(
            (F.col("running") - 1).cast("int").alias("node_id"), "stage", "value"
        )

    def nodes(self) -> DataFrame:
        """Return nodes numbered from 0 by stage and value. Country stages always include ``other``."""
        return self._nodes.withColumn("label", F.concat_ws(" ", "stage", "value"))

    def links(self) -> DataFrame:
        """Return the links between :meth:`nodes`. Every hop has the same total record count."""
        return _with_node_ids(self._hops, self._nodes).select(
            "hop",
            "source_stage",
            "source_value",
            "target_stage",
            "target_value",
            "source_node",
            "target_node",
            "n",
        )
