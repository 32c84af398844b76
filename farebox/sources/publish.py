"""Versioned publishing of tables in a shared folder.

Jobs never overwrite or delete: each run writes a new ``run-<time>-<id>``
folder under a base path and marks it complete last.  Readers take the
newest complete run (or, for staging, the one elected first), so a run that is
stopped half-way is simply ignored and a retry starts afresh.  This also keeps
every write safe against lost executors: Spark's output committer only
publishes finished tasks, and the marker is written after the whole job.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

RUN_PREFIX = "run-"
SUCCESS = "_SUCCESS"
COMPLETE = "_COMPLETE"
ELECTED = "elected"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def work_location(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The base is the session's ``spark.checkpoint.dir``; a job that needs
    scratch or output space fails if the cluster names none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set: name a shared folder for job output")
    return "/".join([base.rstrip("/"), "farebox", *parts])


def source_tag(path: str) -> str:
    """Short stable tag of an input location, to key staged copies by source."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def new_run_path(base: str) -> str:
    """A fresh, never used folder for one run, sortable by start time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{base.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, run_path: str, marker: str = COMPLETE) -> None:
    """Write the completion marker of a run; call it after every table is written."""
    fs, p = _hadoop_path(spark, f"{run_path.rstrip('/')}/{marker}")
    fs.create(p, False).close()


def run_folders(spark: SparkSession, base: str) -> list[str]:
    """Run folders under ``base``, complete or not, oldest first."""
    fs, p = _hadoop_path(spark, base)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return [f"{base.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(RUN_PREFIX)]


def is_complete(spark: SparkSession, run: str, marker: str = SUCCESS) -> bool:
    fs, p = _hadoop_path(spark, f"{run}/{marker}")
    return fs.exists(p)


def latest_complete(spark: SparkSession, base: str, marker: str = SUCCESS) -> str | None:
    """The newest complete run; older ones aren't looked at once it is found."""
    return next((run for run in reversed(run_folders(spark, base)) if is_complete(spark, run, marker)), None)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small new file holding ``text``; one that is there already fails the job."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, False)
    out.write(text.encode())
    out.close()


def elect(spark: SparkSession, run: str, replace: bool = False) -> None:
    """Make a complete run the one that all readers of its base use.

    If another was made so before, that one stays, unless ``replace`` is set:
    then readers change over to ``run``.  Every election has a file of its own,
    and the latest counts.
    """
    base = run.rpartition("/")[0]
    turn = len(_elections(spark, base)) if replace else 0
    while not _claim(spark, run, f"{base}/{ELECTED}-{turn:06d}" if turn else f"{base}/{ELECTED}") and replace:
        turn += 1


def _claim(spark: SparkSession, run: str, election: str) -> bool:
    """Write the run's name as the winner of an election, unless that has one.

    The name is written to a file of its own, which then takes the election's
    name by a rename that never overwrites.  A stop at any point leaves either
    no winner or a complete one, so the next run can go on.
    """
    base, _, name = run.rpartition("/")
    vote = f"{base}/vote-{uuid.uuid4().hex}"
    write_text(spark, vote, name)
    fs, source = _hadoop_path(spark, vote)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        files.rename(source, hadoop.Path(election), keep_existing)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error.java_exception.getClass().getName()):
            raise
        fs.delete(source, False)
        return False
    return True


def _elections(spark: SparkSession, base: str) -> list[str]:
    """Files that name a winner, oldest first."""
    fs, p = _hadoop_path(spark, base)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []
    return sorted(name for name in names if name.startswith(ELECTED))


def elected(spark: SparkSession, base: str) -> str | None:
    """The run chosen by :func:`elect`, or null if there is none yet."""
    base = base.rstrip("/")
    elections = _elections(spark, base)
    return f"{base}/{spark.read.text(f'{base}/{elections[-1]}').first()[0]}" if elections else None
