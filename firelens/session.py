"""Session helpers: a tuned builder and the shared folder for intermediate output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "firelens", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, timestamps in UTC and no web UI.

    ``conf`` adds or overrides Spark settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and the
    library keeps all of its intermediate tables there. When the session has no
    such setting, a local run gets a private folder, registered as the context's
    checkpoint folder, so later checkpoints land in it too; a cluster raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root and (not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors reach")
    if not root:
        root = tempfile.mkdtemp(prefix="firelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', leaving URI schemes intact."""
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def table_path(folder: str, name: str) -> str:
    """Path of the one-file Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else join_path(folder, f"{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session's Hadoop settings reach."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the files directly under ``folder`` ending in ``suffix``."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    )


def publish_single_file(spark: SparkSession, folder: str, target: str, suffix: str = ".csv") -> None:
    """Rename the one part file Spark wrote under ``folder`` to the file ``target``, replacing it.

    Spark writes a folder of part files; a one-partition write has exactly one,
    and this gives it a stable name. Both must be on one storage; no data moves.
    """
    parts = [n for n in list_files(spark, folder, suffix) if n.startswith("part-")]
    if len(parts) != 1:
        raise FileNotFoundError(f"expected one part file under {folder}, found {len(parts)}")
    sc = spark.sparkContext
    src, fs = _fs(spark, join_path(folder, parts[0]))
    dst, _ = _fs(spark, target)
    kind = sc._jvm.org.apache.hadoop.fs.Options.Rename
    how = sc._gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    fs.mkdirs(dst.getParent())
    sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(src), fs.makeQualified(dst), how
    )


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly under ``folder`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (pandas functions) refer to code in
    this package. Where it is not installed on the executors, the package is
    zipped once per application and added with ``addPyFile``, Spark's own way
    of distributing Python code to every executor.
    """
    import importlib.util
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(importlib.util.find_spec("firelens").origin).parent
    folder = tempfile.mkdtemp(prefix="firelens-code-")
    archive = os.path.join(folder, "firelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(package.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
