"""Upserts on plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.operators.ordering import first_per_group
from lacuna.sources import files
from lacuna.sources.tables import create_literal_table

MAX_LAYERS = 16

_PART, _VERSION = "part", "_version"
_MANIFEST = "_current.json"

Layers = Mapping[int, Mapping[int, int]]


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table deduplicated by ``key``, keeping the row with the highest ``precedence`` (nulls rank lowest).

    Batches can therefore be replayed or merged out of order. Arrival order only breaks ties: the later batch wins.

    ``part`` is a low-cardinality integer partition expression derived from the key, such as its month.
    Each merge writes a new version directory, adding one *layer* to every affected partition, and then writes a
    manifest of all layers. It normally compacts only layers no larger than the new one, so each row is rewritten
    a logarithmic number of times and small batches stay cheap. Readers deduplicate across layers (merge-on-read).

    Files are never overwritten, so a failed merge leaves the table unchanged. Concurrent writers are not
    supported. Directories that the latest manifest does not reference can be deleted.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    precedence: Sequence[str]
    part: Column

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of all or selected partitions. ``key_filter`` may drop whole keys before the shuffle."""
        selected = {
            part: layers
            for part, layers in self.layers().items()
            if partitions is None or part in partitions
        }
        single_layer = {
            part: layers for part, layers in selected.items() if len(layers) == 1
        }
        multi_layer = {
            part: layers for part, layers in selected.items() if len(layers) > 1
        }
        deduped_df = first_per_group(
            key_filter(self._stored(multi_layer)), self.key, self._order
        )
        return (
            key_filter(self._stored(single_layer))
            .unionByName(deduped_df)
            .drop(_VERSION)
        )

    def parts_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of ``df`` per table partition."""
        return dict(df.select(self.part.alias(_PART)).groupBy(_PART).count().collect())

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, whose keys must not be null. Only the layers being compacted are read."""
        batch_counts = self.parts_of(batch_df)
        if not batch_counts:
            return
        version = max(self._versions(), default=0) + 1
        manifest = self.layers()
        layers_to_compact = {}
        for part, row_count in batch_counts.items():
            layers = manifest.setdefault(part, {})
            to_compact = layers_to_compact.setdefault(part, {})
            while layers and (
                layers[max(layers)] <= row_count or len(layers) >= MAX_LAYERS
            ):
                latest_version = max(layers)
                to_compact[latest_version] = layers.pop(latest_version)
                row_count += to_compact[latest_version]
            layers[version] = row_count
        new_df = first_per_group(
            batch_df.select(*self.schema.names, F.lit(version).alias(_VERSION)),
            self.key,
            self._order,
        )
        combined_df = new_df.unionByName(self._stored(layers_to_compact)).withColumn(
            _PART, self.part
        )
        # A single range shuffle co-locates each key's rows and produces a few sorted files per partition.
        repartitioned_df = combined_df.repartitionByRange(_PART, *self.key)
        deduped_df = first_per_group(
            repartitioned_df, [_PART, *self.key], self._order
        ).drop(_VERSION)
        deduped_df.write.partitionBy(_PART).parquet(f"{self.folder}/{version}")
        files.write_text(
            self.spark,
            f"{self.folder}/{version}/{_MANIFEST}",
            json.dumps(list(manifest.items())) + "\n",
        )

    def layers(self) -> dict[int, dict[int, int]]:
        """Return ``{partition: {version: input row count}}`` from the latest fully written manifest."""
        for version in sorted(self._versions(), reverse=True):
            text = files.read_text(self.spark, f"{self.folder}/{version}/{_MANIFEST}")
            if text and text.startswith("{") and text.endswith("}"):
                # Legacy manifests predate layers: they list one version per partition and no row counts.
                return {
                    int(part): {layer_version: 0}
                    for part, layer_version in json.loads(text).items()
                }
            if text and text.endswith("\n"):
                return {
                    part: {int(name): count for name, count in layers.items()}
                    for part, layers in json.loads(text)
                }
        return {}

    @property
    def _order(self) -> list[Column]:
        return [F.desc(name) for name in [*self.precedence, _VERSION]]

    def _stored(self, layers: Layers) -> DataFrame:
        paths = [
            f"{self.folder}/{version}/{_PART}={part}"
            for part, versions in layers.items()
            for version in versions
        ]
        if not paths:
            return create_literal_table(self.spark, [], self.schema).withColumn(
                _VERSION, F.lit(0)
            )
        version = F.split_part(
            F.col("_metadata.file_path"), F.lit("/"), F.lit(-3)
        ).cast("int")
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.withColumn(_VERSION, version)

    def _versions(self) -> list[int]:
        return [
            int(name)
            for name in files.list_folder(self.spark, self.folder)
            if name.isdigit()
        ]


def month_partition(time_column: str) -> Column:
    """Return the month of a date or timestamp as ``yyyymm``, the usual ``part`` expression for a time-keyed table."""
    return F.year(time_column) * 100 + F.month(time_column)
