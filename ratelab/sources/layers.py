"""Layer tables (bronze, silver, gold) stored as partitioned Parquet folders.

A ``Layer`` fixes a table's columns, business key, required columns and storage
partitioning. Every layer is partitioned by hash buckets of the series name (bronze: of
the source file, which spreads a dominant series): the folder count stays bounded however
many series there are, a row never moves partition (the bucket derives from the key), and
an upsert rewrites only the buckets its batch touches.

A new table gets as many buckets as the session's ``spark.ratelab.buckets`` says (16 if
unset). The number is stored with the table, and every later run goes by it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ratelab.functions.typing import PERCENT_TYPE

_PCT = T.DecimalType(18, 8)

BUCKETS_SETTING = "spark.ratelab.buckets"
LAYOUT = T.StructType([T.StructField("buckets", T.IntegerType())])


@dataclass(frozen=True)
class Layer:
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    required: tuple[str, ...]
    bucket_by: str | None = None  # key column whose hash picks a row's partition
    buckets: int = 16
    # Columns that spread rows over write tasks: each value set is bounded in
    # size (a series of silver or gold, one file of bronze), so a hot series
    # never lands in one task, and each partition gets few files.
    spread: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition_columns(self) -> list[str]:
        return ["bucket"] if self.bucket_by else []

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.bucket_by)), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` belong to; ``rows`` has the column they derive from."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def touched_by(self, rows: DataFrame) -> Column:
        """Condition on the stored table that prunes it to the partitions of ``rows``."""
        return F.col("bucket").isin(sorted(self.buckets_of(rows))) if self.bucket_by else F.lit(True)

    def stored_schema(self) -> T.StructType:
        extra = [T.StructField(c, T.IntegerType()) for c in self.partition_columns]
        return T.StructType(list(self.schema.fields) + extra)

    def for_write(self, df: DataFrame) -> DataFrame:
        """Rows with partition columns, grouped into write tasks by ``spread``."""
        rows = self.with_partition_columns(df)
        return rows.repartition(*self.spread) if self.spread else rows

    def with_partition_columns(self, df: DataFrame) -> DataFrame:
        """Table rows in table column order plus derived partition columns."""
        derived = [self._bucket().alias("bucket")] if self.bucket_by else []
        return df.select(*[F.col(c) for c in self.columns], *derived)


BRONZE = Layer(
    "bronze",
    T.StructType(
        [
            T.StructField("series_name", T.StringType()),
            T.StructField("data", T.StringType()),
            T.StructField("valor", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    keys=("series_name", "data", "source_file"),
    required=("series_name", "data", "valor", "source_file"),
    bucket_by="source_file",
    spread=("series_name", "source_file"),
)

SILVER = Layer(
    "silver",
    T.StructType(
        [
            T.StructField("series_name", T.StringType()),
            T.StructField("reference_date", T.DateType()),
            T.StructField("value_pct", _PCT),
            T.StructField("source_file", T.StringType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    keys=("series_name", "reference_date"),
    required=("series_name", "reference_date", "value_pct"),
    bucket_by="series_name",
    spread=("series_name",),
)

GOLD = Layer(
    "gold",
    T.StructType(
        [
            T.StructField("series_name", T.StringType()),
            T.StructField("reference_month", T.DateType()),
            T.StructField("nominal_pct", _PCT),
            T.StructField("inflation_pct", _PCT),
            T.StructField("real_pct", _PCT),
            T.StructField("real_12m_pct", _PCT),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    keys=("series_name", "reference_month"),
    required=("series_name", "reference_month", "nominal_pct", "inflation_pct", "real_pct"),
    bucket_by="series_name",
    spread=("series_name",),
)

QUARANTINE_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])


def conform(df: DataFrame, layer: Layer) -> DataFrame:
    """Rows cast to the layer's column types, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in layer.schema.fields])


def create_if_absent(spark: SparkSession, path: str, layer: Layer) -> None:
    """Create an empty typed table at ``path`` unless one is there; a rerun is a no-op."""
    if not layer.bucket_by:
        spark.createDataFrame([], layer.schema).write.mode("ignore").parquet(path)
        return
    buckets = int(spark.conf.get(BUCKETS_SETTING, str(layer.buckets)))
    layout = spark.createDataFrame([(buckets,)], LAYOUT)
    layout.coalesce(1).write.mode("ignore").parquet(f"{path}/_layout")


def as_stored(spark: SparkSession, path: str, layer: Layer) -> Layer:
    """The layer with the number of buckets that the table at ``path`` was created with."""
    if not layer.bucket_by:
        return layer
    return replace(layer, buckets=spark.read.schema(LAYOUT).parquet(f"{path}/_layout").first()[0])


def read_layer(spark: SparkSession, path: str, layer: Layer, with_partitions: bool = False) -> DataFrame:
    """The stored table; its own columns, or with partition columns when asked."""
    try:
        df = spark.read.schema(layer.stored_schema()).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], layer.stored_schema())
    cols = [f.name for f in layer.stored_schema().fields] if with_partitions else layer.columns
    return df.select(*cols)


def percent(col) -> Column:
    return F.col(col).cast(PERCENT_TYPE) if isinstance(col, str) else col.cast(PERCENT_TYPE)
