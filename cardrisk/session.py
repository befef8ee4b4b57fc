"""Session helpers: settings the jobs rely on and a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

# Settings every job assumes.  Wall-clock features are parsed as text, but the
# session zone decides how timestamps print, so pin it to UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cardrisk") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and model bundles below it.
    Only when the session names no such folder (local runs and tests) is a
    fresh local folder created and registered.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark appends a per-application subfolder; jobs share its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cardrisk-")
    spark.sparkContext.setCheckpointDir(local)
    return local


_made: set[str] = set()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run's outputs."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results that :func:`fresh_dir` named in this process; refuse any other."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of every data file at or below ``path``, in ascending order."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(target):
        return []
    found, files = [], store.listFiles(target, True)
    while files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):
            found.append(f"{file.getPath().toString()}|{file.getLen()}|{file.getModificationTime()}")
    return sorted(found)


def ship_by_value(*modules) -> None:
    """Serialise the given modules' functions by value into Python tasks.

    Modules whose functions run inside Python workers (grouped-map and
    stateful steps) are shipped with the task, so executors need not have
    this package installed.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def save_rows(df, path: str):
    """Write ``df`` to the new folder ``path`` and continue from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_if_few(saved: DataFrame, most: int = 200_000) -> DataFrame:
    """Saved rows to join with, marked to go whole to every executor if there are at most ``most``.

    The other side of the join then stays where it is instead of being shuffled.
    """
    return F.broadcast(saved) if saved.count() <= most else saved


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the saved copy.

    Used where one derived frame feeds several passes (fitting lookups,
    fill values and a model), so that its windows and shuffles run once and
    a lost executor re-reads saved files instead of replaying the plan.  The
    copy is compressed by column, a pass reads only the columns it needs, and
    Spark knows its size when it plans joins.
    """
    return save_rows(df, fresh_dir(df.sparkSession, "rows"))
