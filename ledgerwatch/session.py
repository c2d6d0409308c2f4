"""Where jobs keep their output, and size-checked broadcasts.

Jobs write to the shared folder the cluster names in `spark.checkpoint.dir`
(read from the session, never invented), so that a lost executor or a
restarted driver finds committed results and lineage can be cut with
`checkpoint()`. Each run takes a fresh sub-folder and never removes data it
did not create.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side that may go to every executor.
BROADCAST_MAX_BYTES = 64_000_000
# Inputs of more splits than this are never dealt out anew: at Spark's default split size, 8 GB.
SMALL_INPUT_SPLITS = 64

# While typed lines are written:
LINE_WRITES = {
    # The code generated to type a line exceeds what the JVM compiles as one method; Spark then splits it up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task keeps a file open for each of a line's three outcomes, so it need not sort its lines by outcome in
    # memory. Spark sorts all further lines as soon as this many files are open, so it is one more.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
_writing: dict[str, tuple[int, dict[str, str | None]]] = {}
_writing_lock = Lock()
_starting_lock = Lock()


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Without that setting, the session's checkpoint folder is used. A session on
    a single machine may lack both; it then works in its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        root = f"{warehouse.rstrip('/')}/ledgerwatch-work" if warehouse else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the storage root for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/ledgerwatch/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


@contextmanager
def line_writes(spark: SparkSession) -> Iterator[None]:
    """Hold the settings in `LINE_WRITES`; the session's own return when the last of several writes at once ends."""
    session = spark._jsparkSession.sessionUUID()
    with _writing_lock:
        running, own = _writing.get(session, (0, {}))
        if not running:
            own = {name: spark.conf.get(name, None) for name in LINE_WRITES}
            for name, value in LINE_WRITES.items():
                spark.conf.set(name, value)
        _writing[session] = running + 1, own
    try:
        yield
    finally:
        with _writing_lock:
            running, own = _writing.pop(session)
            if running > 1:
                _writing[session] = running - 1, own
            else:
                for name, value in own.items():
                    spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stream_state(spark: SparkSession, parts: int) -> Iterator[None]:
    """Streams started in here keep new state in `parts` parts.

    A stream takes over the session's settings when it starts. One that resumes keeps the parts it has.
    """
    name = "spark.sql.shuffle.partitions"
    with _starting_lock:
        own = spark.conf.get(name)
        spark.conf.set(name, str(parts))
        try:
            yield
        finally:
            spark.conf.set(name, own)


class Scratch:
    """Tables that one run of a job stores in a folder of its own for as long as it needs them.

    A stored table ends the lineage of what is computed from it. Remove a table
    once everything computed from it is stored too.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.stored = spark, new_run_dir(spark, name), set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as a new table and read it from there."""
        df.write.parquet(f"{self.path}/{name}")
        self.stored.add(name)
        return self.spark.read.parquet(f"{self.path}/{name}")

    def remove(self, *names: str) -> None:
        """Delete tables that this run stored; KeyError for any others."""
        for name in names:
            self.stored.remove(name)
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark `df` for broadcast only after checking that its rows fit `max_bytes`.

    The size is the row count times the width Spark assumes for the row's types.
    Above the bound the plain DataFrame is returned and the join shuffles
    (adaptive execution may still pick a broadcast at run time).
    """
    width = 16 + df._jdf.schema().defaultSize()
    return F.broadcast(df) if df.count() * width <= max_bytes else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` to the reliable checkpoint folder and return it.

    Iterative jobs call this each round so a lost executor recomputes from the
    last checkpoint rather than from the start, and plans stay small.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{storage_root(df.sparkSession)}/ledgerwatch/rdd-checkpoints")
    return df.checkpoint(eager=True)


def fence(df: DataFrame, pass_through: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate `df`'s computed columns once, even when later filters test them.

    Catalyst pushes a filter below the projection that computes the columns
    it tests by substituting their definitions, so costly expressions (text
    parsing, say) run once in the filter and again in the projection. Passing
    the row through a one-element `inline` generator keeps filters on computed
    columns above it: each is computed once, in one pass, in generated code.
    Columns in `pass_through` are input columns carried unchanged beside the
    generator, so filters on them still reach the scan.
    """
    kept = [c for c in df.columns if c in pass_through]
    fenced = [c for c in df.columns if c not in pass_through]
    out = df.select(*kept, F.inline(F.array(F.struct(*[F.col(c) for c in fenced]))))
    return out.select(*df.columns)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than there are cores.

    A small extract (a few row groups, or one CSV file in a micro-batch)
    would parse on one or two cores; a round-robin repartition lets every
    core take a share. Large inputs already have many splits and are left
    untouched, so this never adds a shuffle to a big scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_INPUT_SPLITS):
        return df.repartition(cores)
    return df
