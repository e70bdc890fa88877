"""Sorted or bucketed copies of a table, optimized for data skipping on specific lookups.

Once a store has a layout, every write to the base table also updates it in the same transaction.
A layout is therefore never stale, and reports read from it whenever that lets them skip data.
A layout shares any base table files that are already organized correctly, and copies the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerotally.functions.temporal import Moment, epoch_minutes, moment
from aerotally.sources.files import STORE_CODEC

if TYPE_CHECKING:
    from aerotally.sources.store import Snapshot

_MINUTE_FIELD = StructField("layout_minute", LongType())
_BUCKET_COLUMN = "_bucket"


@dataclass(frozen=True)
class Layout:
    """A copy, called ``name``, of the base table ``of``, sorted by ``column`` and then ``key``."""

    name: str
    of: str
    column: str
    key: str


class TimeLayout(Layout):
    """A layout range-partitioned and sorted by a timestamp, so each file covers one time range.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet statistics, so the timestamp is also
    stored as epoch minutes, which lets scans skip row groups and pages.
    """

    def save(self, df: DataFrame, folder: str, num_files: int | None) -> None:
        """Write ``df`` in this layout. Without ``num_files``, Spark sizes files by data volume."""
        # Including the key spreads even a single skewed timestamp across several files.
        sort_cols = [self.column, self.key]
        partition_args = [num_files, *sort_cols] if num_files else sort_cols
        sorted_df = df.repartitionByRange(*partition_args).sortWithinPartitions(
            *sort_cols
        )
        output_df = sorted_df.withColumn(_MINUTE_FIELD.name, epoch_minutes(self.column))
        output_df.write.parquet(folder, compression=STORE_CODEC)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all rows, with each row's file name in ``stored_file``."""
        return snapshot.scan(self.name).withColumn(
            "stored_file", F.col("_metadata.file_name")
        )

    def around(
        self, snapshot: Snapshot, first: Column | None, last: Column | None
    ) -> DataFrame:
        """Return rows from ``first`` to ``last`` at minute granularity; None means unbounded."""
        df = snapshot.appended(self.name, "", [_MINUTE_FIELD])
        minute = F.col(_MINUTE_FIELD.name)
        if first is not None:
            df = df.where(minute >= epoch_minutes(first))
        if last is not None:
            df = df.where(minute <= epoch_minutes(last))
        return df.drop(_MINUTE_FIELD.name)

    def between(self, snapshot: Snapshot, start: Moment, end: Moment) -> DataFrame:
        """Return rows from ``start`` to ``end``, inclusive."""
        first, last = moment(start), moment(end)
        return self.around(snapshot, first, last).where(
            F.col(self.column).between(first, last)
        )


class BucketLayout(Layout):
    """A layout hash-bucketed and sorted by ``column``.

    ``lookup`` reads one bucket, and ``table`` can be joined or aggregated on the column without a
    shuffle.
    """

    def save(self, df: DataFrame, folder: str, buckets: int) -> None:
        """Write ``df`` in this layout."""
        self.save_gathered(self.gather(df, buckets), folder, buckets)

    def gather(
        self,
        df: DataFrame,
        buckets: int,
        num_partitions: int | None = None,
        distinct: bool = False,
    ) -> DataFrame:
        """Repartition so each task holds few buckets, optionally deduplicating in that shuffle."""
        # Unlike one task per bucket, range partitioning lets several tasks write a skewed bucket
        # in sorted order.
        sort_cols = [_BUCKET_COLUMN, self.column, self.key]
        partition_args = [num_partitions, *sort_cols] if num_partitions else sort_cols
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, _bucket(F.col(self.column), buckets)
        )
        partitioned_df = bucketed_df.repartitionByRange(*partition_args)
        return (partitioned_df.distinct() if distinct else partitioned_df).drop(
            _BUCKET_COLUMN
        )

    def save_gathered(self, df: DataFrame, folder: str, buckets: int) -> None:
        """Like `save`, but without a shuffle: each task writes one sorted file per bucket held."""
        writer = df.write.format("parquet").options(
            path=folder, compression=STORE_CODEC
        )
        name = self._catalog_name(folder)
        writer.bucketBy(buckets, self.column).sortBy(self.column, self.key).saveAsTable(
            name
        )
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        df.sparkSession.sql(f"DROP TABLE {name}")

    def save_shared(self, df: DataFrame, folder: str, buckets: int) -> None:
        """Write pre-partitioned base table rows using the table definition that `table` reads."""
        name = self._declare(df.sparkSession, df.schema, folder, buckets)
        try:
            df.write.insertInto(name)
        finally:
            df.sparkSession.sql(f"DROP TABLE {name}")

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all rows, with the bucket ID of each row's file in ``bucket``."""
        bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast(
            "int"
        )
        return snapshot.scan(self.name).withColumn("bucket", bucket_id)

    def lookup(self, snapshot: Snapshot, value: object) -> DataFrame:
        """Return rows whose bucket column equals ``value``, reading only that bucket's files."""
        spark = snapshot.spark
        schema = snapshot.schema(self.name)
        literal = F.lit(value).cast(schema[self.column].dataType)
        (bucket_id,) = (
            spark.range(1).select(_bucket(literal, snapshot.parts_of(self))).head()
        )
        # Spark ignores bucketing in queries without a join or aggregation, so prune files here.
        reader = spark.read.schema(schema).option(
            "pathGlobFilter", f"*_{bucket_id:05d}.c*"
        )
        return reader.parquet(*snapshot.folders(self.name)).where(
            F.col(self.column) == literal
        )

    def table(self, snapshot: Snapshot) -> DataFrame:
        """Return all rows via external tables, since Spark gets bucketing only from its catalog."""
        spark = snapshot.spark
        schema = snapshot.schema(self.name)
        buckets = snapshot.parts_of(self)
        names = (
            self._declare(spark, schema, path, buckets)
            for path in snapshot.folders(self.name)
        )
        # Spark plans a union as if matching buckets were co-located in one task, but keeps them
        # separate for bare scans, which would split aggregates. Any filter, even an always-true
        # one, makes it co-locate them.
        always_true = _bucket(F.col(self.column), buckets) < buckets
        return reduce(
            DataFrame.union, (spark.table(name).where(always_true) for name in names)
        )

    def _declare(
        self, spark: SparkSession, schema: StructType, folder: str, buckets: int
    ) -> str:
        name = self._catalog_name(folder)
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()})
            USING parquet OPTIONS (compression '{STORE_CODEC}')
            CLUSTERED BY ({self.column}) SORTED BY ({self.column}, {self.key})
            INTO {buckets} BUCKETS LOCATION :folder
            """,
            args={"folder": folder},
        )
        return name

    def _catalog_name(self, folder: str) -> str:
        return f"{self.name}_{folder.rpartition('-')[2]}"


def _bucket(value: Column, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to ``value``."""
    return F.pmod(F.hash(value), F.lit(buckets))


FLIGHTS_BY_ARRIVAL = TimeLayout(
    "flights_by_arrival", "flights", "arrival_dt_tm", "flight_number"
)
FLIGHTS_BY_DEPARTURE = TimeLayout(
    "flights_by_departure", "flights", "departure_dt_tm", "flight_number"
)
TICKETS_BY_FLIGHT = BucketLayout(
    "tickets_by_flight", "tickets", "flight", "ticket_number"
)
LAYOUTS = {
    layout.name: layout
    for layout in (FLIGHTS_BY_ARRIVAL, FLIGHTS_BY_DEPARTURE, TICKETS_BY_FLIGHT)
}
