"""Streaming enrichment of log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vigilog.operators import features, geocode
from vigilog.operators.geoip import RangeIndex, locate_roles
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import ADDRESS_COLUMNS, ADDRESS_ROLES
from vigilog.sources.files import join_path
from vigilog.sources.versioned import AppendTable
from vigilog.streaming.job import StreamJob
from vigilog.workspace import cached


class EnrichStream(StreamJob):
    """Appends each record to ``enriched`` exactly once.

    Records that cannot be geocoded are also written to ``unresolved`` with their reported location.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        names: LookupTable,
        geoip_index: RangeIndex,
    ) -> None:
        super().__init__(spark, output)
        self._names, self._index = names, geoip_index
        self.enriched = AppendTable(spark, join_path(output, "enriched"))
        self.unresolved = AppendTable(spark, join_path(output, "unresolved"))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        projected_df = stream_df.select(
            "row_id", "ts", "attack_type", "geo_location", *ADDRESS_COLUMNS
        )
        return {"enrich": projected_df.writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich and append a micro-batch. Idempotent, even after a partial failure."""
        geolocated_df = locate_roles(
            geocode.geocode(batch_df, self._names), self._index, fields=["country"]
        )
        enriched_df = features.split_datetime(geolocated_df).select(
            "row_id",
            F.col("ts").alias("event_time"),
            "event_day",
            "attack_type",
            "geo_lat",
            "geo_lon",
            *(f"{role}_country" for role in ADDRESS_ROLES),
            "geo_location",
        )
        with cached(enriched_df):
            self.enriched.write(enriched_df.drop("geo_location"), batch_id)
            self.unresolved.write(geocode.unresolved(enriched_df), batch_id)

    def result(self) -> DataFrame:
        return self.enriched.read()
