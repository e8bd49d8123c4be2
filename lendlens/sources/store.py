"""Stage tables: written results that later stages and reruns read back.

A job that fans out (one snapshot feeding several marts) or that must survive a
lost executor writes its stage to a shared folder and reads it back.  Reading a
written table cuts the lineage, so a retried task recomputes from the stored
files instead of from the raw sources.

The folder is the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), under ``lendlens``; a session may name another
with ``spark.lendlens.store``.  Only when neither is set does the store fall
back to the session's warehouse folder, and it then also registers that folder
as the checkpoint folder so ``DataFrame.checkpoint`` works.

Every stage is written with a fingerprint of its inputs and parameters.  A
rerun whose fingerprint matches reuses the stored stage, which is how a
multi-stage refresh resumes from the first stage not yet written.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_FINGERPRINT = "_lendlens_fingerprint"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage tables of this session."""
    configured = spark.conf.get("spark.lendlens.store", None)
    if configured:
        return configured.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        ckpt = f"{warehouse}/_lendlens_checkpoints"
        spark.sparkContext.setCheckpointDir(ckpt)
    return f"{ckpt.rstrip('/')}/lendlens"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder: later passes (model iterations) read the
    stored rows instead of recomputing the lineage, and a lost executor does not reach back to the sources."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a new name and move it over ``path``, so readers see the old text or the new one."""
    fs, fresh = _hadoop_fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    replace = getattr(hadoop, "Options$Rename").OVERWRITE
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = replace
    target = hadoop.Path(path)
    hadoop.FileContext.getFileContext(fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(fresh), fs.makeQualified(target), options)


@cache
def _code_version() -> str:
    """Hash of the library modules that stages are built with."""
    package = Path(__file__).resolve().parent.parent
    modules = sorted(m for part in ("functions", "operators", "plans", "sources", "streaming") for m in (package / part).glob("*.py"))
    return hashlib.sha256(b"".join(m.read_bytes() for m in modules)).hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Hash of every input file's path, size and modification time, of the parameters, and of the library's code.

    A file rewritten inside a table folder, or a changed job, therefore never finds an old stage.
    """
    parts = []
    for p in sorted(paths):
        fs, jpath = _hadoop_fs(spark, p)
        if not fs.exists(jpath):
            parts.append(f"{p}:missing")
            continue
        files = fs.listFiles(jpath, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
        parts.extend(sorted(found))
    blob = json.dumps({"inputs": parts, "params": params, "code": _code_version()}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


class StageStore:
    """Versioned Parquet tables under one shared folder.

    Each write of table ``name`` goes to a fresh folder ``<root>/<name>/<version>``
    and only then does the pointer file ``<root>/<name>/_CURRENT`` move to it.
    Readers therefore never see a half-written table, a failed write leaves the
    previous version current, and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or checkpoint_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _current(self, name: str) -> str | None:
        version = read_text(self.spark, f"{self.path(name)}/_CURRENT")
        if version is None and path_exists(self.spark, f"{self.path(name)}/_CURRENT"):
            raise ValueError(f"the pointer file of stage table {name!r} is empty")
        return f"{self.path(name)}/{version}" if version else None

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"stage table {name!r} has not been written under {self.root}")
        return self.spark.read.parquet(current)

    def _new_version(self) -> str:
        return f"v{uuid.uuid4().hex[:12]}"

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        fingerprint: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new current version of table ``name`` and read it back.

        ``check`` sees the written rows first; when it raises, the previous version stays current.
        """
        version = self._new_version()
        target = f"{self.path(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if check is not None:
            check(self.spark.read.parquet(target))
        if fingerprint is not None:
            write_text(self.spark, f"{target}/{_FINGERPRINT}", fingerprint)
        write_text(self.spark, f"{self.path(name)}/_CURRENT", version)
        return self.spark.read.parquet(target)

    def backup(self, name: str, suffix: str = "backup") -> bool:
        """Copy the current version of ``name`` to table ``name__<suffix>`` before a rebuild."""
        if not self.exists(name):
            return False
        self.replace(f"{name}__{suffix}", self.read(name))
        return True

    def fingerprint_of(self, name: str) -> str | None:
        current = self._current(name)
        return read_text(self.spark, f"{current}/{_FINGERPRINT}") if current else None

    def stage(self, name: str, build: Callable[[], DataFrame], fingerprint: str, **write_opts) -> DataFrame:
        """Reuse stage ``name`` when it was written with ``fingerprint``, else build and write it."""
        current = self._current(name)
        if current is not None and read_text(self.spark, f"{current}/{_FINGERPRINT}") == fingerprint:
            return self.spark.read.parquet(current)
        return self.replace(name, build(), fingerprint=fingerprint, **write_opts)

    def new_version_path(self, name: str) -> str:
        """A fresh folder for a new version of ``name``; call ``mark_current`` once it is complete."""
        return f"{self.path(name)}/{self._new_version()}"

    def mark_current(self, name: str, version_path: str) -> None:
        write_text(self.spark, f"{self.path(name)}/_CURRENT", version_path.rstrip("/").rsplit("/", 1)[-1])

    def current_path(self, name: str) -> str | None:
        return self._current(name)

    def save_fingerprint(self, version_path: str, fingerprint: str) -> None:
        write_text(self.spark, f"{version_path}/{_FINGERPRINT}", fingerprint)

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as headed CSV (a new version of ``name``) and read it back with its schema."""
        version = self._new_version()
        target = f"{self.path(name)}/{version}"
        df.write.mode("errorifexists").option("header", True).csv(target)
        write_text(self.spark, f"{self.path(name)}/_CURRENT", version)
        return self.spark.read.schema(df.schema).option("header", True).csv(target)
