"""Written stages, exports and saved artifacts.

Long jobs write each stage as a Parquet table in a shared folder (normally the
cluster's ``spark.checkpoint.dir``).  A stage's folder name carries a
fingerprint of its parameters, of the input files it was built from and of this
package's code, so a rerun reuses an unchanged stage and rebuilds any other.  Writing a stage also cuts the lineage, so a
lost executor recomputes from the last written stage rather than from the raw
log.

Stages are first written under a fresh temporary name and then renamed into
place.  Exports and saved tables, which are replaced from time to time, keep each
version in a folder of its own beside a small file that names the current one;
that file is replaced in one step, so readers always find one whole version.
Nothing is ever deleted.
"""

from __future__ import annotations

import functools
import hashlib
import importlib.resources
import json
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.session import stage_root

log = logging.getLogger("timelines.stages")


class _Fs:
    """Thin access to the Hadoop file system of the session for paths."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark._jvm
        self.conf = spark._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return bool(self._fs(p).getFileStatus(self._path(p)).isDirectory())

    def rename(self, src: str, dst: str) -> bool:
        fs = self._fs(src)
        parent = self._path(dst).getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        return bool(fs.rename(self._path(src), self._path(dst)))

    def signature(self, p: str) -> list:
        """Size, file count and modification time of a file or folder."""
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return [p, None]
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        return [p, int(summary.getLength()), int(summary.getFileCount()),
                int(status.getModificationTime())]

    def files(self, p: str) -> list[str]:
        """Visible files at a path: a file, a folder's own files, or what a pattern matches."""
        found = []
        for status in self._fs(p).globStatus(self._path(p)) or []:
            inside = self._fs(p).listStatus(status.getPath()) if status.isDirectory() else [status]
            found += [s.getPath().toString() for s in inside
                      if not s.isDirectory() and s.getPath().getName()[0] not in "._"]
        return sorted(found)

    def first_line(self, p: str) -> str:
        """First line of a plain or compressed text file."""
        stream = self._fs(p).open(self._path(p))
        try:
            codec = self.jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(self.conf).getCodec(self._path(p))
            text = self.jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            return self.jvm.java.io.BufferedReader(text).readLine() or ""
        finally:
            stream.close()

    def names(self, p: str) -> list[str]:
        """Names of everything directly in a folder; none if it is absent."""
        fs, path = self._fs(p), self._path(p)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def create_empty(self, p: str) -> None:
        self._fs(p).create(self._path(p), False).close()

    def folder_signature(self, p: str) -> list:
        """Name, size and modification time of everything directly in a folder."""
        fs = self._fs(p)
        if not fs.exists(self._path(p)):
            return [p, None]
        return sorted([s.getPath().getName(), *self.signature(s.getPath().toString())[1:]]
                      for s in fs.listStatus(self._path(p)))


#: Start of the names of empty files that mark versions; the last one by name marks the current version.
_CURRENT = "_current-"

#: One lock per stage, so that parallel callers build it once.
_LOCKS: dict[str, threading.RLock] = {}


@functools.cache
def _code_version() -> str:
    """Hash of the package's modules, without those for training corpora, which write no stages."""
    digest = hashlib.sha1()
    folders = [importlib.resources.files("timelines")]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir() and entry.name not in ("llm", "__pycache__"):
                folders.append(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.read_bytes())
    return digest.hexdigest()


def _fingerprint(name: str, params: dict, input_sigs: list) -> str:
    blob = json.dumps({"stage": name, "params": params, "inputs": input_sigs, "code": _code_version()},
                      sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


class StageStore:
    """Reuses or writes named stages under ``root``.

    With ``root=None`` stages are simply built lazily each time.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._fs = _Fs(spark) if root else None
        # Stages live under a namespace (default "default"); a run that must
        # not reuse earlier stages sets spark.timelines.stageNamespace.
        self.namespace = spark.conf.get("spark.timelines.stageNamespace", "default")

    def stage_path(self, name: str, params: dict, inputs: list[str]) -> str:
        sigs = [self._fs.signature(p) for p in inputs]
        return f"{self.root}/stages/{self.namespace}/{name}/{_fingerprint(name, params, sigs)}"

    def materialize(self, name: str, build: Callable[[], DataFrame],
                    params: dict | None = None, inputs: list[str] | None = None,
                    entity: str | None = None) -> DataFrame:
        """The stage read back from its table, building and writing it if needed.

        With ``entity``, the rows and distinct entities of a new stage are counted and logged.
        """
        if self.root is None:
            return build()
        path = self.stage_path(name, params or {}, inputs or [])
        if self.write_once(path, build) and entity:
            log_counts(name, self.spark.read.parquet(path), entity)
        return self.spark.read.parquet(path)

    def write_once(self, path: str, build: Callable[[], DataFrame]) -> bool:
        """Write a table at ``path`` unless it is there already; whether it was written."""
        with _LOCKS.setdefault(path, threading.RLock()):
            if self._fs.exists(f"{path}/_SUCCESS"):
                log.info("reusing %s", path)
                return False
            tmp = f"{path}.tmp-{uuid.uuid4().hex}"
            build().write.mode("errorifexists").parquet(tmp)
            # Another application may have built the table meanwhile; then that one serves.
            if not self._fs.exists(f"{path}/_SUCCESS"):
                if self._fs.exists(path):
                    self._fs.rename(path, f"{path}.aside-{uuid.uuid4().hex}")
                if not self._fs.rename(tmp, path) and not self._fs.exists(f"{path}/_SUCCESS"):
                    raise OSError(f"could not move {tmp} to {path}")
            log.info("wrote %s", path)
            return True


def log_counts(stage: str, df: DataFrame, entity: str) -> None:
    """Log the rows and the distinct entities of a stage."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(entity).alias("k")).first()
    log.info("%s: %d rows, %d distinct %s", stage, row["n"], row["k"], entity)


def scratch_table(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, to be used several times.

    Its rows are computed once and then stay as they are, also when an executor is lost. The folder goes
    when the application ends. A local session without a checkpoint folder gets a temporary one; on a
    cluster that would be a folder of one machine, so there it is an error.
    """
    spark = df.sparkSession
    root = stage_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timelines-"))
        root = spark.sparkContext.getCheckpointDir()
    folder = f"{root.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def _format_floats(df: DataFrame, decimals: int) -> DataFrame:
    """Every floating column as text with exactly ``decimals`` places."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c.isNotNull() & ~F.isnan(c), F.format_string(f"%.{decimals}f", c))
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new version of the table at ``path``, as Parquet or headed CSV, and make it the current one.

    Returns the version's folder. Earlier versions stay beside it.
    """
    version = uuid.uuid4().hex
    folder = f"{path.rstrip('/')}/{version}"
    if fmt == "csv":
        df.write.option("header", True).option("nullValue", "").csv(folder)
    else:
        df.write.parquet(folder)
    fs = _Fs(df.sparkSession)
    last = max((n for n in fs.names(path) if n.startswith(_CURRENT)), default=f"{_CURRENT}0-")
    number = int(last.split("-")[1]) + 1
    # Marks are only added: file systems may delete a file before they replace it, and a reader could find none.
    fs.create_empty(f"{path.rstrip('/')}/{_CURRENT}{number:012d}-{version}")
    return folder


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of a table written by :func:`write_table`; None without one."""
    marks = [n for n in _Fs(spark).names(path) if n.startswith(_CURRENT)]
    return f"{path.rstrip('/')}/{max(marks).split('-')[2]}" if marks else None


def export_csv(df: DataFrame, path: str, decimals: int = 5,
               header_names: dict[str, str] | None = None) -> str:
    """Headed CSV hand-off: floats at ``decimals`` places, NULL as an empty field."""
    out = _format_floats(df, decimals)
    if header_names:
        out = out.withColumnsRenamed(header_names)
    return write_table(out, path, fmt="csv")


def save_artifact(df: DataFrame, path: str) -> str:
    """Store a result table (attributions, weights) as Parquet."""
    return write_table(df, path)


def load_artifact(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table stored with :func:`save_artifact`."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no saved table at {path}")
    return spark.read.parquet(folder)
