"""A keyed Parquet table that supports upserts without reading or rewriting unaffected partitions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmart.functions.frames import add_columns
from fleetmart.sources import files
from fleetmart.sources.versions import Version, VersionedFolder

MAX_PENDING_CHANGES = 16
IDS_PER_PART = 1 << 22
_PARTS_FILE = "parts.json"


def id_range_partition_expr(column: str) -> str:
    """Return a SQL expression that range-partitions sequential IDs, so that recent rows are colocated."""
    return f"{column} DIV {IDS_PER_PART}"


def _is_batch_applied(batch: str, versions: Iterable[Version]) -> bool:
    return any(version.label == batch for version in versions)


class UpsertTable:
    """A merge-on-read table that applies each named batch exactly once, as a version with only the changed rows.

    `part` is an integer SQL partition expression whose value must never change for a given key. Each version
    has a manifest that maps partitions to the versions containing their rows. A partition that accumulates
    too many deltas is compacted by the next batch, which limits read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        part: str,
        max_pending: int = MAX_PENDING_CHANGES,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.keys = list(keys)
        self.part = part
        self.max_pending = max_pending

    def _replace(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            base.join(updates, self.keys, "left_anti")
            .select(*base.columns)
            .unionByName(updates)
        )

    def _latest(self, schema: dict, parts: Mapping[str, list[str]]) -> DataFrame:
        def read_versions(version_slice: slice) -> DataFrame:
            partition_versions = (
                (part, version)
                for part, versions in parts.items()
                for version in versions[version_slice]
            )
            paths = (
                f"{self.folder.root}/versions/{version}/rows/{part}"
                for part, version in partition_versions
            )
            return self.spark.read.schema(
                StructType.fromJson(schema).add("_version", "integer")
            ).parquet(*paths)

        df = read_versions(slice(1))
        if any(len(versions) > 1 for versions in parts.values()):
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
            updates = (
                add_columns(read_versions(slice(1, None)), _recency=row_number_expr)
                .filter("_recency = 1")
                .drop("_recency")
            )
            df = self._replace(df, updates)
        return df.drop("_version")

    def exists(self) -> bool:
        return bool(self.folder.versions())

    def has_applied(self, batch: str) -> bool:
        return _is_batch_applied(batch, self.folder.versions())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key. If `near` is given, read only the partitions that its rows map to."""
        manifest = files.read_json(self.spark, f"{self.folder.current()}/{_PARTS_FILE}")
        parts = manifest["parts"]
        if near is not None:
            requested_parts = (
                f"_part={part}"
                for (part,) in near.selectExpr(self.part).distinct().collect()
            )
            parts = {part: parts[part] for part in requested_parts if part in parts}
        return self._latest(manifest["schema"], parts)

    def upsert(self, updates: DataFrame, batch: str) -> None:
        """Upsert rows by key, skipping the batch if it was already applied. Keys must be unique and non-null."""
        versions = self.folder.versions()
        if _is_batch_applied(batch, versions):
            return
        parts = (
            files.read_json(self.spark, f"{versions[-1].path}/{_PARTS_FILE}")["parts"]
            if versions
            else {}
        )
        schema = updates.schema.jsonValue()
        parts_to_compact = {
            part: parts.pop(part)
            for part in list(parts)
            if len(parts[part]) > self.max_pending
        }
        df = (
            self._replace(self._latest(schema, parts_to_compact), updates)
            if parts_to_compact
            else updates
        )
        with self.folder.new_version(batch) as version:
            with_metadata = add_columns(
                df, _version=str(version.number), _part=self.part
            )
            with_metadata.hint("rebalance", "_part").write.partitionBy("_part").parquet(
                f"{version.path}/rows"
            )
            for name in files.list_names(self.spark, f"{version.path}/rows"):
                if name.startswith("_part="):
                    parts.setdefault(name, []).append(version.path.rpartition("/")[2])
            files.write_json(
                self.spark,
                f"{version.path}/{_PARTS_FILE}",
                {"schema": schema, "parts": parts},
            )
