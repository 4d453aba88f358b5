"""Session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder on their own: intermediate results go
to the folder the cluster names in ``spark.checkpoint.dir``, and tables,
models and stream progress go under a workspace root given by the caller.
Tables and models are versioned: a write never overwrites or removes files.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

# Settings that matter for the plans in this package: AQE re-plans joins and
# splits skewed partitions (one blanket order carries a tenth of all
# shipments), and UTC keeps dates and timestamps stable across hosts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores: int, executors: int) -> dict[str, str]:
    """Settings sized for a data set of ``input_bytes`` on the given cluster.

    The initial shuffle partition count gives about 256 MB per partition of
    input (AQE coalesces small ones at run time), and never fewer than two
    waves of tasks; file splits are 256 MB; a partition counts as skewed at
    4x the median and 512 MB, so the blanket order's join partition is split;
    AQE may broadcast a join side it measured under 64 MB; streaming state is
    kept in RocksDB so large dedup state spills to local disk.
    """
    slots = max(1, executor_cores * executors)
    partitions = max(2 * slots, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``), if set."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage in the shared checkpoint folder.

    Used where one intermediate feeds several branches of a plan, so it is
    computed once and a lost executor does not recompute the whole job. Without
    a checkpoint folder the rows are persisted (memory, then disk) instead.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    log.warning("spark.checkpoint.dir is not set; persisting instead of checkpointing")
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


#: Rows of the input tables that a shuffle partition of a large job gets, and the most that small ones are joined to.
ROWS_PER_PARTITION, JOINED_BYTES = 200_000, "16m"


@contextmanager
def enough_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run jobs over so many input rows with more shuffle partitions, if the session has too few for them.

    With a fixed number of partitions, what a task sorts and aggregates at once grows with the tables.
    """
    needed = math.ceil(rows / ROWS_PER_PARTITION)
    settings = {"spark.sql.shuffle.partitions": str(needed), "spark.sql.adaptive.advisoryPartitionSizeInBytes": JOINED_BYTES}
    if needed <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings = {}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def workspace_root(spark: SparkSession) -> str:
    """Root folder for tables, models and stream progress of this session.

    ``tidewater.workspace`` wins; otherwise a ``tidewater`` folder beside the
    checkpoint folder, so everything lands on storage the cluster shares. A
    local session without either uses its warehouse folder.
    """
    root = spark.conf.get("tidewater.workspace", None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return os.path.join(os.path.dirname(ckpt.rstrip("/")), "tidewater")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set tidewater.workspace or spark.checkpoint.dir to a folder that all executors share")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "tidewater")


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one data set's tables, models and streams."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def run_dir(self, name: str) -> str:
        """A fresh folder for one run of ``name`` (never reused, never removed)."""
        return f"{self.root}/runs/{name}-{uuid.uuid4().hex[:12]}"


def workspace_for(spark: SparkSession, data_dir: str) -> Workspace:
    """The workspace of the data set stored at ``data_dir``."""
    base = os.path.basename(os.path.normpath(data_dir))
    slug = re.sub(r"[^A-Za-z0-9]+", "_", base).strip("_") or "data"
    place = data_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
    digest = uuid.uuid5(uuid.NAMESPACE_URL, place).hex[:8]
    return Workspace(f"{workspace_root(spark)}/{slug}-{digest}")


# ------------------------------------------------------------ versioned tables

VERSION_LOG = "_versions"
VERSION_SCHEMA = "path string, written_at timestamp, made_from string"


def new_version_path(folder: str) -> str:
    """A fresh folder for the next version of the table or model at ``folder``."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{folder.rstrip('/')}/v-{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, folder: str, version: str, made_from: str | None = None) -> str:
    """Make the complete ``version`` the current one of ``folder`` (an append to its log)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version, now, made_from)], VERSION_SCHEMA).write.mode("append").parquet(
        f"{folder.rstrip('/')}/{VERSION_LOG}"
    )
    return version


def write_version(df: DataFrame, folder: str, made_from: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``folder`` and return its path.

    Nothing is overwritten or removed. The rows go to a fresh folder, and only
    once they are complete is a row naming that folder appended to the
    table's version log; a reader sees the previous version or the new one,
    never a partly written one, and a job that fails mid-write leaves the
    table as it was. Expiring old versions is left to the storage's owner.
    ``made_from`` names what the rows were derived from, so that a reader can
    tell whether they are still up to date.
    """
    version = new_version_path(folder)
    df.write.partitionBy(*partition_by).parquet(version)
    return commit_version(df.sparkSession, folder, version, made_from)


def current_version(spark: SparkSession, folder: str, made_from: str | None = None) -> str | None:
    """Path of the newest committed version of ``folder``; None when it has none.

    With ``made_from``, also None when that version was made from anything else.
    """
    try:
        log_rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{folder.rstrip('/')}/{VERSION_LOG}")
        row = log_rows.orderBy(F.col("written_at").desc(), F.col("path").desc()).first()
    except AnalysisException:
        return None
    return None if row is None or made_from not in (None, row["made_from"]) else row["path"]


def read_current(spark: SparkSession, folder: str, made_from: str | None = None) -> DataFrame | None:
    """The newest committed version of the table at ``folder``; None as for :func:`current_version`."""
    path = current_version(spark, folder, made_from)
    return None if path is None else spark.read.parquet(path)


def source_stamp(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when files under the paths are added, removed or written again.

    Only the file listing is read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = F.xxhash64("path", "length", "modificationTime")
    found = files.select("path", "length", "modificationTime").agg(F.count("*"), F.coalesce(F.bit_xor(mark), F.lit(0))).first()
    return f"{found[0]} files {found[1] & (2**64 - 1):016x}"


# ------------------------------------------------------------ tables that grow by columns

COLUMN_LOG = "_columns"


def append_by_name(df: DataFrame, folder: str) -> None:
    """Append rows to the table at ``folder``, matching columns by name.

    Columns that the table lacks are added to it; earlier rows stay as they
    are and read as NULL there. A column that comes back with another type is
    refused. The columns are kept in a small log of their own, so that readers
    need not open every file for its schema.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    held = dict(_columns(spark, folder))
    new = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    for name, kind in new:
        if held.get(name, kind) != kind:
            raise ValueError(f"column {name} of {folder} is {held[name]}, not {kind}")
    added = [(name, kind) for name, kind in new if name not in held]
    if added:
        spark.createDataFrame(added, "name string, kind string").coalesce(1).write.mode("append").parquet(f"{folder}/{COLUMN_LOG}")
    df.write.mode("append").parquet(f"{folder}/rows")


def _columns(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    try:
        rows = spark.read.schema("name string, kind string").parquet(f"{folder}/{COLUMN_LOG}").distinct().collect()
    except AnalysisException:
        return []
    return sorted((r["name"], r["kind"]) for r in rows)


def read_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that :func:`append_by_name` put in the table, with every column it ever got."""
    folder = folder.rstrip("/")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in _columns(spark, folder))
    return spark.read.schema(schema).parquet(f"{folder}/rows")
