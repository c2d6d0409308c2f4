"""Small storage helpers on the Hadoop file system API.

Works on any file system Spark can write whose rename leaves an existing file
alone (HDFS and most stores do; on local disks a hard link serves). Whatever
changes over time is a folder of small numbered files. Each is published whole,
once, and never replaced or removed: a reader takes the one with the highest
number, and of two writers that want the same number one is told to look again.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Whether `folder` holds a file that Spark reads."""
    fs, p = _fs(spark, folder)
    return bool(fs.exists(p)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give folder `source` the name `target` in one step, unless that was already done."""
    fs, new = _fs(spark, target)
    _, old = _fs(spark, source)
    fs.mkdirs(new.getParent())
    if not fs.exists(new) and not fs.rename(old, new) and not fs.exists(new):
        raise OSError(f"could not move {source} to {target}")


def folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in `parent`, in order."""
    fs, p = _fs(spark, parent)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def latest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and text of the newest file in `folder`; (0, None) if there is none."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return 0, None
    names = [f.getPath().getName() for f in fs.listStatus(root)]
    number = max((int(n) for n in names if n.isdigit()), default=0)
    return (number, _read_text(spark, f"{folder}/{number:012d}")) if number else (0, None)


def publish_next(spark: SparkSession, folder: str, number: int, text: str) -> bool:
    """Publish `text` as the file after `number`; False if another writer already published that one."""
    fs, root = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(root)
    # A mount point tells what stands behind it.
    root = fs.resolvePath(root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = jvm.org.apache.hadoop.fs.Path(root, f"{number + 1:012d}")
    written = jvm.org.apache.hadoop.fs.Path(root, f".{uuid.uuid4().hex}.tmp")
    out = fs.create(written, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if root.toUri().getScheme() != "file":
        return not fs.exists(target) and bool(fs.rename(written, target))
    local = lambda path: jvm.java.io.File(path.toUri().getPath()).toPath()
    try:
        # Unlike a rename, a link never replaces a file.
        jvm.java.nio.file.Files.createLink(local(target), local(written))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    finally:
        fs.delete(written, False)
    return True


def publish(spark: SparkSession, folder: str, text: str) -> None:
    """Make `text` the newest file in `folder`, whatever others publish meanwhile."""
    while not publish_next(spark, folder, latest(spark, folder)[0], text):
        pass


def reserve_ids(spark: SparkSession, folder: str, rows: DataFrame) -> int:
    """The first id of a range that no other call gets, wide enough for `monotonically_increasing_id` over `rows`.

    Ranges are recorded in `folder`. A writer that breaks off leaves its range unused.
    """
    # Without columns, this needs no more than the number of tasks.
    width = max(rows.select(F.lit(1)).rdd.getNumPartitions(), 1) << 33
    while True:
        number, text = latest(spark, folder)
        first = int(text or 1)
        if publish_next(spark, folder, number, str(first + width)):
            return first


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet data at `path`, or an empty DataFrame of `schema` if nothing is there."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


VERSIONS = "_versions"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the committed version under `root`, or None before the first commit."""
    _, name = latest(spark, f"{root}/{VERSIONS}")
    return f"{root}/{name}" if name else None


def new_version(root: str) -> tuple[str, str]:
    """(name, path) for a not-yet-visible version folder under `root`."""
    name = f"v-{uuid.uuid4().hex}"
    return name, f"{root}/{name}"


def commit_version(spark: SparkSession, root: str, name: str) -> None:
    """Make version `name` the one readers see."""
    publish(spark, f"{root}/{VERSIONS}", name)


def input_signature(spark: SparkSession, path: str) -> str:
    """A digest of every file under `path` (name, size, modification time).

    It changes whenever a file is added, removed or rewritten, so a result
    derived from the input can be reused exactly as long as the input stands.
    """
    import hashlib

    fs, root = _fs(spark, path)
    files = fs.listFiles(root, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|"
                       f"{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()


def publish_once(spark: SparkSession, target: str, build: "DataFrame") -> DataFrame:
    """Write `build` to `target` unless a complete copy is already there.

    The data is written to a unique folder beside `target` and renamed into
    place, so a reader sees either nothing or a complete copy; when two runs
    race, the first rename wins and the other run reads the winner's copy.
    """
    if not exists(spark, f"{target}/_SUCCESS"):
        staging = f"{target}.{uuid.uuid4().hex}.staging"
        build.write.parquet(staging)
        fs, dest = _fs(spark, target)
        jvm = spark.sparkContext._jvm
        fs.mkdirs(dest.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), dest) and not exists(
                spark, f"{target}/_SUCCESS"):
            raise OSError(f"could not publish {target}")
    return spark.read.parquet(target)


def plan_fingerprint(df: DataFrame) -> str:
    """A digest of `df`'s analysed plan with expression ids removed: equal for the
    same computation in any session, different when the computation changes."""
    import hashlib
    import re

    text = re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())
    # Lambda variables of higher-order functions get a fresh numbered name per use.
    text = re.sub(r"\blambda (\w+?)_\d+\b", r"lambda \1", text)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()
