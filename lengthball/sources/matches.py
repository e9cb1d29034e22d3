"""Tables that follow from each match's feed rows, kept current as batches of rows arrive.

``arrivals`` holds the rows as received, and every derived table what follows
from them; all are plain Parquet, partitioned by a hash of match_id.  A batch is
written to partitions of its own.  The derived tables are then worked out anew for
the partitions that it touches, from all their rows, and replace those partitions
alone (Spark's dynamic partition overwrite).

So a batch can be added again at any time: its rows replace themselves, and the
derived partitions come out the same.  That is also how a stopped run is mended,
since ``arrivals`` never loses a row to a stopped replacement of another table.
Matches only ever gain rows, so no derived partition has to become empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lengthball.sources.schemas import DELIVERIES

PART, BATCH, SHARE = "match_part", "batch", "match_share"
#: Bytes of feed for each partition, and the fewest partitions.
PART_BYTES, FEWEST = 8 << 30, 16
#: Bytes of stored feed for each task that works on whole matches; sorted in memory they take about 25 times as much.
SHARE_BYTES = 32 << 20
#: Where a match is worked out: its partition, and its share of the partition.
PLACE = (PART, SHARE)


def _at(spark: SparkSession, path: str):
    """The file system and the path object of ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Within the block, a task writes up to ``most`` partitions side by side instead of sorting its rows by partition."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def parts_for(spark: SparkSession, feed: str, part_bytes: int = PART_BYTES, fewest: int = FEWEST) -> int:
    """How many partitions suit the feed at the path ``feed``: doubled until each gets about ``part_bytes`` of it."""
    files, path = _at(spark, feed)
    size = files.getContentSummary(path).getLength() if files.exists(path) else 0
    n = fewest
    while n * part_bytes < size:
        n *= 2
    return n


@dataclass(frozen=True)
class MatchTables:
    """``derive`` gives each derived table from the feed rows of whole matches; all lie under ``root`` on shared storage.

    ``by_match`` is for derived tables about as large as the feed: rows go to the task of
    their match, and that task also writes what follows from them, so they are shuffled once.
    ``derive`` then finds the columns ``PLACE`` in the rows, groups by them too, and keeps them.
    """

    root: str
    derive: Mapping[str, Callable[[DataFrame], DataFrame]]
    parts: int = FEWEST
    by_match: bool = False

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _put(self, rows: DataFrame, name: str, *by: str) -> None:
        """Replaces the partitions of table ``name`` that ``rows`` fall in."""
        placed = rows.withColumn(PART, F.pmod(F.xxhash64("match_id"), F.lit(self.parts)).cast("int"))
        # Rebalancing gathers each partition's rows, then cuts large ones and joins small ones by size.
        self._write(placed.hint("rebalance", PART), name, *by)

    def _write(self, placed: DataFrame, name: str, *by: str) -> None:
        with _open_files(placed.sparkSession, FEWEST):
            (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PART, *by).parquet(self._path(name)))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """The stored ``rows``, each match in one task and each task within one partition."""
        files, path = _at(rows.sparkSession, self._path("arrivals"))
        shares = 1 + files.getContentSummary(path).getLength() // (self.parts * SHARE_BYTES)
        share = F.col(PART) * shares + F.pmod(F.xxhash64("match_id", F.lit(SHARE)), F.lit(shares))
        return rows.withColumn(SHARE, share.cast("int")).repartitionById(self.parts * shares, SHARE)

    def _read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """The rows of table ``name``; none if nothing was written yet."""
        files, path = _at(spark, self._path(name))
        return spark.read.schema(schema).parquet(self._path(name)) if files.exists(path) else spark.createDataFrame([], schema)

    def _arrivals(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "arrivals", StructType([*DELIVERIES, StructField(PART, IntegerType()), StructField(BATCH, StringType())]))

    def rows(self, spark: SparkSession) -> DataFrame:
        """All feed rows added so far, as received."""
        return self._arrivals(spark).select(*DELIVERIES.fieldNames())

    def add(self, batch: DataFrame, batch_id: str) -> None:
        """Adds the rows of ``batch``, or replaces those added under the same id, and brings the derived tables up to date."""
        spark, columns = batch.sparkSession, DELIVERIES.fieldNames()
        self._put(batch.select(*columns).withColumn(BATCH, F.lit(batch_id)), "arrivals", BATCH)
        arrivals = self._arrivals(spark)
        # At most as many small numbers as there are partitions; only the batch's own files are read.
        touched = [r[0] for r in arrivals.where(F.col(BATCH) == batch_id).select(PART).distinct().collect()]
        if touched:
            rows = arrivals.where(F.col(PART).isin(touched))
            for name, derived in self.derive.items():
                if self.by_match:
                    self._write(derived(self._dealt(rows.drop(BATCH))).drop(SHARE), name)
                else:
                    self._put(derived(rows.select(*columns)), name)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The derived table ``name`` over all rows added so far."""
        place = [StructField(c, IntegerType()) for c in PLACE] if self.by_match else []
        schema = self.derive[name](spark.createDataFrame([], StructType([*DELIVERIES, *place]))).drop(*PLACE).schema
        return self._read(spark, name, StructType([*schema, StructField(PART, IntegerType())])).drop(PART)
