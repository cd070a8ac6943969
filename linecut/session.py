"""Session settings and the shared working folder used by jobs that write.

Jobs that cut lineage, stage files or keep streaming progress write under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage (HDFS, object store, NFS); it is never replaced by a
machine-local one. Only a local-mode session without the setting gets a fresh
temporary folder, which is what tests and laptop runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(
    master: str = "local[*]",
    app_name: str = "linecut",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions; the session time zone is UTC so
    that dates derived from timestamps do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context). A local-mode session without one gets a new temporary folder;
    any other session without one is an error, because executors on different
    machines could not see a local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="linecut-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = sc.getCheckpointDir() or folder
    return _LOCAL_FALLBACK[key].rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def ship_code() -> None:
    """Send this package's Python functions to executors by value.

    The jobs that run Python on executors (batched loads and text
    operators) then work whether or not the package is installed on the worker
    machines; only pandas and pyarrow need to be there.
    """
    import linecut
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(linecut)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any store that Spark can reach."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).exists(place)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it, or None if it lies on another store, such as HDFS."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(sc._jsc.hadoopConfiguration())
    return store.makeQualified(place).toUri().getPath() if store.getUri().getScheme() == "file" else None
