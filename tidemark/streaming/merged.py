"""A table loaded in countless small parts, whose files are merged while loads and readers carry on.

Every load and every merge writes a new folder of files, a part, and then a new
version: a short list of the parts that make up the table.  Readers take the newest
version, so a load or a merge appears all at once or not at all, and one
that broke off leaves nothing that a reader sees.  Parts of about the same size are merged
as soon as there are several of them; how many parts remain depends on the rows in
the table, not on the number of loads.
"""

from __future__ import annotations

import json
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.streaming.versioned import exists

# Parts of one size class that are merged into one.
FAN_IN = 8
# Rows of the smallest size class, and rows per file of a larger part.
SMALL_PART_ROWS = 1_000_000
FILE_ROWS = 2_000_000
# Seconds for which readers may go on using a version that has been replaced.
RETAIN_SECONDS = 3600.0


class MergedTable:
    """One writer's table under ``path``, sorted by ``sort_by`` inside its files.

    ``partition_by`` splits the table into folders that can be read alone.  Files
    that no version names any more are removed after ``retain_seconds``, unless an
    earlier process wrote them.
    """

    def __init__(self, path: str, schema: StructType, partition_by: str | None = None, sort_by: str | None = None,
                 fan_in: int = FAN_IN, small_part_rows: int = SMALL_PART_ROWS, retain_seconds: float = RETAIN_SECONDS):
        self.path, self.schema, self.partition_by, self.sort_by = path, schema, partition_by, sort_by
        self.fan_in, self.small_part_rows, self.retain_seconds = fan_in, small_part_rows, retain_seconds
        self._unused: dict[str, float] = {}

    def _files(self, spark: SparkSession, *parts: str):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))
        return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version(self, spark: SparkSession) -> dict:
        """The newest version: its number, the last load in it, and the rows of each part."""
        if not exists(spark, f"{self.path}/versions"):
            return {"number": 0, "load": -1, "parts": {}}
        folder, fs = self._files(spark, "versions")
        newest = max(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))
        return json.loads(spark.read.text(f"{self.path}/versions/{newest}", wholetext=True).first()[0])

    def _switch(self, spark: SparkSession, version: dict) -> None:
        """Make ``version`` the newest; it is written aside and then named, so that readers never see half of it."""
        aside, fs = self._files(spark, "versions", f"_{uuid.uuid4().hex}")
        out = fs.create(aside)
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        named, _ = self._files(spark, "versions", f"{version['number']:012d}.json")
        if not fs.rename(aside, named):
            raise OSError(f"could not name version {named}")

    def _write(self, rows: DataFrame, n_rows: int) -> str:
        """Write a part that no version names yet."""
        part = f"part={uuid.uuid4().hex}"
        self._unused[part] = time.monotonic()
        order = [c for c in (self.partition_by, self.sort_by) if c]
        if order:
            rows = rows.repartitionByRange(n_rows // FILE_ROWS + 1, *order).sortWithinPartitions(*order)
        writer = rows.write.partitionBy(self.partition_by) if self.partition_by else rows.write
        writer.parquet(f"{self.path}/parts/{part}")
        return part

    def _read(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        full = StructType([*self.schema.fields, StructField("part", StringType())])
        rows = spark.read.schema(full).option("basePath", f"{self.path}/parts").parquet(*[f"{self.path}/parts/{p}" for p in parts])
        return rows.select(*self.schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row loaded so far, once."""
        return self._read(spark, list(self._version(spark)["parts"]))

    def load(self, rows: DataFrame, load_id: int) -> None:
        """Add ``rows``; a load whose id, or a later one, is in the table already changes nothing."""
        spark = rows.sparkSession
        version = self._version(spark)
        if load_id <= version["load"]:
            return
        n_rows = rows.count()
        parts = dict(version["parts"])
        if n_rows:
            parts[self._write(rows.select(*self.schema.names), n_rows)] = n_rows
        self._switch(spark, {"number": version["number"] + 1, "load": load_id, "parts": parts})

    def _size_class(self, n_rows: int) -> int:
        return max(0, math.ceil(math.log(n_rows / self.small_part_rows, self.fan_in)))

    def merge(self, spark: SparkSession) -> None:
        """Merge parts until every size class has fewer than ``fan_in``, then remove files that nobody needs."""
        while True:
            version = self._version(spark)
            classes: dict[int, list[str]] = {}
            for part, n_rows in version["parts"].items():
                classes.setdefault(self._size_class(n_rows), []).append(part)
            crowded = [c for c, parts in classes.items() if len(parts) >= self.fan_in]
            if not crowded:
                break
            # Smaller parts go along, so that a class filled by this merge is not merged again at once.
            merged = [p for c, parts in classes.items() if c <= max(crowded) for p in parts]
            n_rows = sum(version["parts"][p] for p in merged)
            whole = self._write(self._read(spark, merged), n_rows)
            kept = {p: n for p, n in version["parts"].items() if p not in merged}
            self._switch(spark, {**version, "number": version["number"] + 1, "parts": {**kept, whole: n_rows}})
        self._remove_unused(spark, version["parts"])

    def _remove_unused(self, spark: SparkSession, used: dict[str, int]) -> None:
        now = time.monotonic()
        for part, since in list(self._unused.items()):
            if part in used:
                # Its time runs from the version that leaves it out.
                self._unused[part] = now
            elif now - since >= self.retain_seconds:
                folder, fs = self._files(spark, "parts", part)
                fs.delete(folder, True)
                del self._unused[part]
