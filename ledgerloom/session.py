"""Session-level helpers: table access, work folders and size-checked broadcasts.

Every job reads its inputs through :func:`table` so that column pruning and
filter pushdown reach the Parquet scan, writes its outputs under a fresh folder
below the session's shared checkpoint directory, and broadcasts a join side
only after proving that the side is small.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# A side that may be broadcast to every executor has at most so many rows and so many bytes.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 2**20


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    one gets a private folder, because executors of a cluster cannot see a
    machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerloom-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ship_library(spark: SparkSession) -> None:
    """Let Python workers import this package, on all machines and also in a session that has already started.

    The package is sent once for each Spark application, as an archive that the driver serves to its executors.
    """
    context, package = spark.sparkContext, Path(__file__).parent
    name = f"{package.name}-library.zip"
    if not any(file.endswith(name) for file in context.listFiles):
        archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / name
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(package.rglob("*.py")):
                out.write(file, file.relative_to(package.parent))
        context.addPyFile(str(archive))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below :func:`work_root` for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder.

    Used between iterations of iterative jobs so that plans stay short and a
    lost executor recomputes from the checkpoint, not from the first input.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run inside as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in Spark's rows: 8, and the contents of texts, arrays, maps and structs."""
    if isinstance(kind, (StringType, BinaryType)):
        held = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        if isinstance(kind.elementType, (StringType, BinaryType, ArrayType, MapType, StructType)):
            held = F.aggregate(value, F.lit(0).cast("long"), lambda total, v: total + value_bytes(v, kind.elementType))
        else:
            held = F.size(value) * 8
    elif isinstance(kind, MapType):
        held = value_bytes(F.map_keys(value), ArrayType(kind.keyType)) + value_bytes(F.map_values(value), ArrayType(kind.valueType))
    elif isinstance(kind, StructType):
        held = sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(0))
    else:
        return F.lit(8).cast("long")
    return F.coalesce(held, F.lit(0)).cast("long") + 8


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows that hold at most ``max_bytes`` together.

    Looks at no more than ``max_rows + 1`` rows, of which only the sizes leave their tasks.
    """
    width = sum((value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields), F.lit(0))
    n, held = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count("*"), F.sum("width")).first()
    return n <= max_rows and (held or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when :func:`fits_broadcast` holds; a larger side is left to a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame with fewer partitions than task slots over all of them.

    For CPU-heavy per-row work (parsing raw lines) on an input stored as a
    few large row groups. An input that already has enough partitions, as any
    large table does, is returned unchanged, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
