"""A keyed Parquet table with atomic upserts.

Film ids are random, so even a small sync touches every bucket of a bucketed table, and rewriting
the affected buckets means rewriting the table. This table uses merge-on-read instead: an upsert
writes only its own rows as a new segment, and readers filter out rows replaced by later segments.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelindex.files import Folder
from reelindex.operators.frames import union_all
from reelindex.operators.key_filter import KeyBloomFilter
from reelindex.operators.selection import can_broadcast, prefilter_by_keys
from reelindex.operators.skew import skew_join
from reelindex.sinks.journal import CommitLog, new_data_folder

# The table version in which a row was written.
VERSION_COLUMN = "_version"

# Log tables include this date column in their key. Their files are sorted by it, so a lookup by
# date can skip the row groups and pages of all other dates.
DAY_COLUMN = "day"


@dataclass(frozen=True)
class _Segment:
    """A data folder and, for an upsert, a folder with the keys whose older rows it replaces."""

    version: int
    rows: str
    replaces: str | None = None


@dataclass(frozen=True)
class _Manifest:
    version: int
    schema: str | None = None
    segments: tuple[_Segment, ...] = ()
    batch: str | None = None


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )


def _build_date_range_filter(keys_df: DataFrame) -> str:
    """Build a predicate of literal date ranges that can be pushed down to the Parquet reader."""
    days = set(keys_df.agg(F.collect_set(DAY_COLUMN)).first()[0])
    one_day = timedelta(days=1)
    starts = sorted(day for day in days if day == date.min or day - one_day not in days)
    ends = sorted(day for day in days if day == date.max or day + one_day not in days)
    ranges = (
        f"{DAY_COLUMN} >= DATE '{start}' AND {DAY_COLUMN} <= DATE '{end}'"
        for start, end in zip(starts, ends)
    )
    return " OR ".join(ranges) or "false"


class KeyedTable:
    """A Parquet table at ``path`` that supports upserts by ``key``.

    Every write returns the version it committed. A write may record its streaming ``batch`` id,
    so that `has_batch` can detect a replay after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("id",),
        max_segments: int = 16,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self.max_segments = max_segments
        self._journal = CommitLog(spark, self.path)

    def exists(self) -> bool:
        return self._manifest().schema is not None

    def version(self) -> int:
        return self._manifest().version

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` is the most recently committed micro-batch."""
        return self._manifest().batch == batch

    def create(self, schema: StructType | str) -> None:
        """Create the table if it does not exist."""
        manifest = self._manifest()
        if manifest.schema is None:
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(_Manifest(manifest.version + 1, _schema_to_ddl(struct_type)))

    def drop(self) -> None:
        """Drop the table if it exists. Data files remain and are listed by `obsolete_folders`."""
        manifest = self._manifest()
        if manifest.schema is not None:
            self._commit(_Manifest(manifest.version + 1))

    def read(self, since: int = 0, with_version: bool = False) -> DataFrame:
        """Return the current rows, optionally only those written in version ``since`` or later."""
        manifest = self._existing_manifest()
        segments = [
            segment for segment in manifest.segments if segment.version >= since
        ]
        df = self._live_rows(manifest.schema, segments)
        if since:
            df = df.filter(f"{VERSION_COLUMN} >= {since}")
        return df if with_version else df.drop(VERSION_COLUMN)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, a set of distinct full or partial keys.

        A small key set needs no shuffle. If it includes `DAY_COLUMN`, only those days are read.
        """
        manifest = self._existing_manifest()
        df = self._live_rows(manifest.schema, manifest.segments, keys_df).drop(
            VERSION_COLUMN
        )
        return (
            df.filter(_build_date_range_filter(keys_df))
            if DAY_COLUMN in keys_df.columns
            else df
        )

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching ``keys_df``, for a downstream join by key.

        `read` scans a heavily updated table three times to avoid shuffling most rows. This scans it
        once and drops the replaced rows in a shuffle and sort that the caller's join reuses.
        """
        manifest = self._existing_manifest()
        schema = manifest.schema
        segments = manifest.segments
        has_upserts = any(segment.replaces for segment in segments[1:])
        if not has_upserts or can_broadcast(
            replaced_keys_df := self._replaced_keys(schema, segments[1:])
        ):
            return prefilter_by_keys(self.read(), keys_df)
        if can_broadcast(keys_df):
            return self.lookup(keys_df)
        df = self._scan(schema, [segment.rows for segment in segments], None)
        upserts_df = replaced_keys_df.dropna(subset=self.key).withColumnRenamed(
            VERSION_COLUMN, "_upsert"
        )
        latest_upsert = F.expr(
            f"max(_upsert) OVER (PARTITION BY {', '.join(self.key)})"
        )
        combined_df = prefilter_by_keys(
            union_all([df, upserts_df]), keys_df
        ).withColumn("_upsert", latest_upsert)
        return combined_df.filter(f"{VERSION_COLUMN} >= coalesce(_upsert, 0)").drop(
            VERSION_COLUMN, "_upsert"
        )

    def overwrite(self, df: DataFrame) -> int:
        """Replace the table's contents with ``df``."""
        version = self._manifest().version + 1
        segment = _Segment(version, self._write(df, version))
        return self._commit(_Manifest(version, _schema_to_ddl(df.schema), (segment,)))

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        """Append rows without checking for existing keys."""
        manifest = self._begin(df, batch)
        return self._add(
            manifest, _Segment(manifest.version, self._write(df, manifest.version))
        )

    def upsert(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        batch: str | None = None,
    ) -> int:
        """Insert the rows of ``df``, replacing all existing rows with matching keys.

        If ``replacing`` is given, its keys are replaced instead. It must include every key in
        ``df``; any additional keys are deleted.
        """
        manifest = self._begin(df, batch)
        data_folder = keys_folder = self._write(df, manifest.version)
        if replacing is not None:
            keys_folder = self._write(replacing.select(*self.key), manifest.version)
        return self._add(manifest, _Segment(manifest.version, data_folder, keys_folder))

    def compact(self) -> None:
        """Rewrite the table as a single segment, so that reads need no join."""
        manifest = self._manifest()
        if len(manifest.segments) > 1:
            self._fold(manifest, first=0)

    def obsolete_folders(self) -> list[str]:
        """List folders the current version does not reference, for a retention job to remove."""
        manifest = self._manifest()
        referenced = {
            name
            for segment in manifest.segments
            for name in (segment.rows, segment.replaces)
        }
        return [
            f"{self.path}/data/{name}"
            for name in Folder(self.spark, self.path).names("data/*")
            if f"data/{name}" not in referenced
            and int(name.split("-")[0]) <= manifest.version
        ]

    def _manifest(self) -> _Manifest:
        version, entry = self._journal.latest()
        if entry.get("schema") and entry["key"] != self.key:
            raise ValueError(
                f"{self.path} is keyed by {entry['key']}, not by {self.key}"
            )
        segments = tuple(_Segment(**segment) for segment in entry.get("segments", ()))
        return _Manifest(version, entry.get("schema"), segments, entry.get("batch"))

    def _existing_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return manifest

    def _commit(self, manifest: _Manifest) -> int:
        self._journal.commit(manifest.version, {**asdict(manifest), "key": self.key})
        return manifest.version

    def _begin(self, df: DataFrame, batch: str | None) -> _Manifest:
        """Validate the schema and return the next version's manifest, without its new segment."""
        manifest = self._manifest()
        schema = _schema_to_ddl(df.schema)
        if manifest.schema not in (None, schema):
            raise ValueError(f"{self.path} holds ({manifest.schema}), not ({schema})")
        return _Manifest(
            manifest.version + 1, schema, manifest.segments, batch or manifest.batch
        )

    def _write(self, df: DataFrame, version: int, stamp: bool = True) -> str:
        folder = new_data_folder(version)
        output_df = (
            df.selectExpr("*", f"{version}L AS {VERSION_COLUMN}") if stamp else df
        )
        if DAY_COLUMN in self.key:
            output_df = output_df.hint("rebalance", DAY_COLUMN).sortWithinPartitions(
                DAY_COLUMN
            )
        # Use zstd: random ids make up much of a table, and the default codec cannot compress them.
        output_df.write.parquet(f"{self.path}/{folder}", compression="zstd")
        return folder

    def _add(self, manifest: _Manifest, segment: _Segment) -> int:
        manifest = replace(manifest, segments=(*manifest.segments, segment))
        self._commit(manifest)
        if len(manifest.segments) > self.max_segments:
            self._fold(manifest, self._first_to_fold(manifest.segments))
        return manifest.version

    def _scan(
        self, schema: str, folders: Sequence[str], keys_df: DataFrame | None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{schema}, {VERSION_COLUMN} bigint")
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        if keys_df is None:
            return df
        join_keys = [key for key in self.key if key in keys_df.columns]
        return skew_join(
            prefilter_by_keys(df, keys_df.select(*join_keys)),
            keys_df,
            join_keys,
            "left_semi",
        )

    def _replaced_keys(
        self,
        schema: str,
        segments: Sequence[_Segment],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        folders = [segment.replaces for segment in segments if segment.replaces]
        return self._scan(schema, folders, keys_df).select(*self.key, VERSION_COLUMN)

    def _live_rows(
        self,
        schema: str,
        segments: Sequence[_Segment],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        folders = [segment.rows for segment in segments]
        if not any(segment.replaces for segment in segments[1:]):
            return self._scan(schema, folders, keys_df)
        older_df = self._scan(schema, folders[:-1], keys_df)
        latest_df = self._scan(schema, folders[-1:], keys_df)
        replaced_keys_df = self._replaced_keys(schema, segments[1:], keys_df)
        if keys_df is not None or can_broadcast(replaced_keys_df):
            return self._not_replaced(older_df, replaced_keys_df).union(latest_df)
        # Full rows are expensive to shuffle. Rows whose keys were never upserted bypass the join,
        # and a key-only anti join filters out most of the replaced rows.
        replaced_filter = KeyBloomFilter(replaced_keys_df.select(*self.key))
        maybe_replaced_df = replaced_filter.passing(older_df)
        live_filter = KeyBloomFilter(
            self._not_replaced(
                maybe_replaced_df.select(*self.key, VERSION_COLUMN), replaced_keys_df
            )
        )
        verified_df = self._not_replaced(
            live_filter.passing(maybe_replaced_df), replaced_keys_df
        )
        return replaced_filter.failing(older_df).union(verified_df).union(latest_df)

    def _not_replaced(
        self, older_df: DataFrame, replaced_keys_df: DataFrame
    ) -> DataFrame:
        same_key = " AND ".join(
            f"older.{column} = later.{column}" for column in self.key
        )
        is_replaced = F.expr(
            f"{same_key} AND older.{VERSION_COLUMN} < later.{VERSION_COLUMN}"
        )
        return older_df.alias("older").join(
            replaced_keys_df.alias("later"), is_replaced, "left_anti"
        )

    def _first_to_fold(self, segments: Sequence[_Segment]) -> int:
        """Return the index of the first segment to include in a size-tiered compaction.

        An older segment is included only once the newer ones add up to its size, so large segments
        are rarely rewritten, however often small ones arrive. Sizes are row counts: the bytes of a
        small segment are mostly Parquet footers, which can outweigh compressed data.
        """
        reader = self.spark.read.schema(f"{VERSION_COLUMN} bigint")
        sizes = [
            reader.parquet(f"{self.path}/{segment.rows}").count()
            for segment in segments
        ]
        eligible = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(eligible, len(sizes) - 2)

    def _fold(self, manifest: _Manifest, first: int) -> None:
        """Compact the segments from index ``first`` onward, preserving each row's version."""
        version = manifest.version + 1
        retained = manifest.segments[:first]
        to_compact = manifest.segments[first:]
        data_folder = self._write(
            self._live_rows(manifest.schema, to_compact), version, stamp=False
        )
        keys_folder = None
        if retained and any(segment.replaces for segment in to_compact):
            grouped_keys = self._replaced_keys(manifest.schema, to_compact).groupBy(
                *self.key
            )
            keys_folder = self._write(
                grouped_keys.agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN)),
                version,
                stamp=False,
            )
        segments = (
            *retained,
            _Segment(to_compact[-1].version, data_folder, keys_folder),
        )
        self._commit(replace(manifest, version=version, segments=segments))
