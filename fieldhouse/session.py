"""Session settings and storage locations.

Stored tables, streaming checkpoints and lineage cuts go under one shared
folder. On a cluster that is the folder named by ``spark.checkpoint.dir``
(or ``fieldhouse.storage.dir`` when a deployment wants tables elsewhere); a
machine-local folder is never chosen by the library.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import SparkSession

STORAGE_CONF = "fieldhouse.storage.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting and size-checked broadcast), UTC timestamps, and ANSI
# arithmetic (the library guards divisions and casts with try_ functions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Folder that holds the stored tables of this deployment."""
    explicit = _conf(spark, STORAGE_CONF)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/fieldhouse"


def code_fingerprint() -> str:
    """Hash of this package's source, so results stored by one version of the
    code are never reused by another."""
    global _CODE_FINGERPRINT
    if _CODE_FINGERPRINT is None:
        digest = hashlib.sha1()
        package = Path(__file__).parent
        for path in sorted(package.rglob("*.py")):
            digest.update(str(path.relative_to(package)).encode())
            digest.update(path.read_bytes())
        _CODE_FINGERPRINT = digest.hexdigest()[:12]
    return _CODE_FINGERPRINT


_CODE_FINGERPRINT: str | None = None


def source_scope(root: str) -> str:
    """Short stable tag of a source folder, so tables upserted from different
    sources never merge and a new release goes on with the tables it finds."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/tables/{name}"


def stream_state_path(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/streams/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's filesystem API, so it works on any store."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough to serve as a commit marker."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file written by :func:`write_marker`."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hadoop_path)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
