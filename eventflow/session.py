"""Session settings and the shared working folder.

The library never sets cluster-wide options behind the caller's back.
``configure`` applies the settings the operators rely on (UTC session time,
adaptive execution); ``work_dir`` finds the shared folder named by
``spark.checkpoint.dir`` for jobs that cut lineage or keep a manifest.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: times are compared in UTC, and adaptive
# execution may coalesce small shuffle partitions and split skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the operators rely on."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, manifests and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    on a cluster this must be a shared file system path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running "
            "jobs that write checkpoints or manifests"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/eventflow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def _package_zip() -> bytes:
    """The ``eventflow`` sources as a zip archive, built in memory."""
    import io
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make ``eventflow`` importable in the Python workers of this session.

    Pandas and user functions defined in this package are pickled by
    reference, so executors must be able to import it.  One tiny task asks
    a worker first; where the package is installed on the nodes (or on the
    workers' path) nothing is shipped.  Otherwise the package is zipped and
    added with ``addPyFile``, which is what ``--py-files`` does.  The zip is
    written under the shared checkpoint folder through Hadoop's file system
    API; only a session without one (a local run) uses a local scratch
    folder.  Both happen at most once per session.
    """
    import os
    import tempfile

    sc = spark.sparkContext
    if getattr(sc, "_eventflow_shipped", False):
        return
    # The probe must not refer to this package itself: only builtins.
    probe = sc.parallelize([0], 1).map(
        lambda _: __import__("importlib.util").util.find_spec("eventflow") is not None
    )
    if all(probe.collect()):
        sc._eventflow_shipped = True
        return
    data = _package_zip()
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(
            f"{root.rstrip('/')}/eventflow/package-{uuid.uuid4().hex[:12]}/eventflow.zip")
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        target = path.toString()
    else:
        target = os.path.join(tempfile.mkdtemp(prefix="eventflow-pkg-"), "eventflow.zip")
        with open(target, "wb") as fh:
            fh.write(data)
    sc.addPyFile(target)
    sc._eventflow_shipped = True


def job(fn):
    """Mark ``fn(spark, root, ...)`` as a named job: before it plans
    anything, apply ``configure`` and make the package importable by the
    session's Python workers."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs):
        configure(spark)
        ship_package(spark)
        return fn(spark, root, *args, **kwargs)

    return run
