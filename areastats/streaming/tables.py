"""Tables rewritten or extended by micro-batches, idempotently per batch id.

Nothing is ever overwritten or deleted. Each write goes to a fresh folder,
and a batch commits by creating its own small pointer file once that folder is
complete. A replayed batch (Spark reruns an unfinished micro-batch under the
same id after a restart) finds its pointer and does nothing, or, if the
earlier attempt stopped before committing, writes a new folder and commits
that; the unfinished folder is simply never referenced.

``VersionedTable`` holds versions (an upsert rewrites only the key-hash buckets
it touches); ``BatchLog`` holds one folder per batch (appends write only the
batch). On a cluster with a table format offering MERGE, the upsert call site
is where that MERGE belongs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class PointerFiles:
    """Pointer files ``<prefix><batch>`` under a root, each holding lines of text."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._Path(self.root))

    def all(self) -> dict[int, list[str]]:
        if not self.exists():
            return {}
        out = {}
        for status in self._fs.listStatus(self._Path(self.root)):
            name = status.getPath().getName()
            if name.startswith(self.prefix):
                out[int(name[len(self.prefix):])] = self._read(status.getPath())
        return out

    def _read(self, path) -> list[str]:
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(self._fs.open(path), "UTF-8"))
        try:
            lines, line = [], reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return lines
        finally:
            reader.close()

    def create(self, batch_id: int, lines: list[str]) -> None:
        """Commit: write to a fresh temporary name, then rename to the pointer name."""
        tmp = self._Path(f"{self.root}/_tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        out.write(bytearray("\n".join(lines).encode("utf-8")))
        out.close()
        self._fs.rename(tmp, self._Path(f"{self.root}/{self.prefix}{batch_id}"))


class VersionedTable:
    """A table whose versions are committed per batch.

    With ``keys``, rows are partitioned into ``buckets`` by a hash of the key
    columns; a version's pointer lists one folder per bucket, and an upsert
    rewrites only the buckets holding the keys it touches, reusing the other
    buckets' folders from the version before. Without keys, every commit
    writes the whole table (used for small complete results).
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str] | None = None,
                 buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.buckets = buckets
        self._pointers = PointerFiles(spark, self.root, "_version-")

    def _cols(self):
        return [f.name for f in self.schema.fields]

    def _bucket(self):
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    @staticmethod
    def _manifest(lines: list[str]) -> dict[int, str]:
        out = {}
        for line in lines:
            if line:
                bucket, folder = line.split("\t")
                out[int(bucket)] = folder
        return out

    def _frame(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{f}" for f in folders]
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self._cols())

    def _version(self, batch_id: int | None) -> dict[int, str]:
        """Manifest of the latest version before ``batch_id`` (or the latest, if None)."""
        versions = self._pointers.all()
        candidates = [v for v in versions if batch_id is None or v < batch_id]
        return self._manifest(versions[max(candidates)]) if candidates else {}

    def read(self) -> DataFrame:
        """The current rows (empty before the first batch)."""
        return self._frame(list(self._version(None).values()))

    def base(self, batch_id: int) -> DataFrame:
        """All rows of the version before ``batch_id``."""
        return self._frame(list(self._version(batch_id).values()))

    def base_keys(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Rows of the version before ``batch_id`` whose keys appear in ``keys``; reads only their buckets."""
        manifest = self._version(batch_id)
        wanted = self._touched(keys)
        rows = self._frame([manifest[b] for b in wanted if b in manifest])
        return rows.join(keys.select(*self.keys).distinct(), self.keys, "left_semi")

    def _touched(self, keys: DataFrame) -> list[int]:
        # At most ``buckets`` small integers reach the driver.
        return sorted(r[0] for r in keys.select(self._bucket().alias("b")).distinct().collect())

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._pointers.all()

    def _write_buckets(self, rows: DataFrame, batch_id: int) -> tuple[str, list[int]]:
        folder = f"v-{batch_id}-{uuid.uuid4().hex}"
        rows.withColumn("_bucket", self._bucket()).write.mode("errorifexists").partitionBy("_bucket").parquet(
            f"{self.root}/{folder}")
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        written = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
                   if st.getPath().getName().startswith("_bucket=")]
        return folder, written

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the whole version of ``batch_id``, unless that batch already committed."""
        if self.committed(batch_id):
            return
        rows = df.select(*self._cols())
        if self.keys:
            folder, written = self._write_buckets(rows, batch_id)
            self._pointers.create(batch_id, [f"{b}\t{folder}/_bucket={b}" for b in written])
        else:
            folder = f"v-{batch_id}-{uuid.uuid4().hex}"
            rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
            self._pointers.create(batch_id, [f"0\t{folder}"])

    def upsert(self, batch: DataFrame, batch_id: int, replace: DataFrame | None = None) -> None:
        """Replace every row whose key is in ``replace`` (default: the batch's keys) by the batch's rows.

        Only the buckets of those keys are read and rewritten.
        """
        if self.committed(batch_id):
            return
        keys = (replace if replace is not None else batch).select(*self.keys).distinct()
        touched = self._touched(keys)
        manifest = self._version(batch_id)
        old = self._frame([manifest[b] for b in touched if b in manifest])
        rows = old.join(keys, self.keys, "left_anti").unionByName(batch.select(*self._cols()))
        folder, written = self._write_buckets(rows, batch_id)
        new = {b: f for b, f in manifest.items() if b not in touched}
        new.update({b: f"{folder}/_bucket={b}" for b in written})
        self._pointers.create(batch_id, [f"{b}\t{f}" for b, f in sorted(new.items())])


class BatchLog:
    """An append-only table with one committed folder per batch.

    With ``keys``, each batch's rows are partitioned into ``buckets`` by a hash
    of those columns, and ``read_keys`` reads only the buckets that can hold
    the requested keys.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str] | None = None,
                 buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.buckets = buckets
        self._pointers = PointerFiles(spark, self.root, "_batch-")

    def _bucket(self):
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self._pointers.all():
            return
        folder = f"b{batch_id}-{uuid.uuid4().hex}"
        rows = batch.select(*[f.name for f in self.schema.fields])
        path = f"{self.root}/attempt={folder}"
        if self.keys:
            rows.withColumn("bucket", self._bucket()).write.mode("errorifexists").partitionBy("bucket").parquet(path)
        else:
            rows.write.mode("errorifexists").parquet(path)
        self._pointers.create(batch_id, [folder])

    def _committed(self) -> list[str]:
        return [lines[0] for _, lines in sorted(self._pointers.all().items())]

    def _log(self) -> DataFrame | None:
        """All committed rows; unfinished attempts are excluded by a partition filter."""
        from pyspark.sql import functions as F

        committed = self._committed()
        if not committed:
            return None
        return self.spark.read.parquet(self.root).where(F.col("attempt").isin(committed))

    def read(self) -> DataFrame:
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        return log.select(*[f.name for f in self.schema.fields])

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Rows whose key columns appear in ``keys`` (distinct key rows)."""
        from pyspark.sql import functions as F

        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        # The bucket numbers (at most ``buckets`` small integers) become a
        # partition filter, so only those bucket folders are listed and read.
        wanted = [r[0] for r in keys.select(self._bucket().alias("b")).distinct().collect()]
        rows = log.where(F.col("bucket").isin(wanted)).join(keys, self.keys, "left_semi")
        return rows.select(*[f.name for f in self.schema.fields])
