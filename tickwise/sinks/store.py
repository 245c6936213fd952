"""Tables kept as numbered version folders.

Parquet folders cannot be rewritten in place while they are read, and an
upsert reads the current table.  So each write of a ``VersionedTable`` goes
to a new folder ``v00000001``, ``v00000002`` ...; readers take the newest
folder that holds a ``_SUCCESS`` marker.  A streaming micro-batch leaves its
name in the version it writes.  Repeated after a failure, it finds its name on
the newest version and writes that one again from the version before; any
other batch, also one of a new checkpoint, writes above the newest version.

Old versions are kept (the folder is the table's history); pruning them is
an operational task for whoever owns the root folder.
"""

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return has_marker(spark, path, "_SUCCESS")


def has_marker(spark: SparkSession, folder: str, name: str) -> bool:
    fs, hpath = _fs(spark, folder)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, name)))


def put_marker(spark: SparkSession, folder: str, name: str) -> None:
    """An empty file that readers of the folder skip (``name`` starts with _)."""
    fs, hpath = _fs(spark, folder)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, name), True).close()


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def _numbered(self) -> list:
        """Version numbers with a folder, committed or not, ascending (one listing)."""
        fs, hpath = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        return sorted(int(st.getPath().getName()[1:]) for st in fs.listStatus(hpath)
                      if st.isDirectory() and st.getPath().getName().startswith(_PREFIX)
                      and st.getPath().getName()[1:].isdigit())

    def versions(self) -> list:
        """Committed version numbers, ascending."""
        return [v for v in self._numbered() if complete(self.spark, self.path(v))]

    def latest_version(self, before: int | None = None):
        """The newest committed version (below ``before``).  Checks markers
        from the newest folder down, so the cost does not grow with history."""
        for v in reversed(self._numbered()):
            if (before is None or v < before) and complete(self.spark, self.path(v)):
                return v
        return None

    def version_for(self, batch: str) -> int:
        """The version that the micro-batch named ``batch`` has to write."""
        latest = self.latest_version()
        if latest is None:
            return 0
        return latest if has_marker(self.spark, self.path(latest), f"_batch-{batch}") else latest + 1

    def write_batch(self, df: DataFrame, version: int, batch: str) -> str:
        path = self.write(df, version=version)
        put_marker(self.spark, path, f"_batch-{batch}")
        return path

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, before: int | None = None) -> DataFrame:
        v = self.latest_version(before)
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int | None = None, partition_by=None, sort_within=None) -> str:
        """Write ``df`` as ``version`` (default: one past the newest) and
        return its folder.  Never writes over the folder being read."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        target = self.path(version)
        writer.parquet(target)
        return target

    def create_if_absent(self, initial: DataFrame) -> None:
        """Write ``initial`` as version 0 unless the table already exists."""
        if not self.exists():
            self.write(initial, version=0)
