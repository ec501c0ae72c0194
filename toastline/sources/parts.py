"""Tables stored in parts, so that a change rewrites only the parts it touches.

A part is a list of folders. Which folders make up which part of which table is itself a small table;
writing it anew puts all changes of a run into effect at once. Until then readers see the state before,
and a run that fails leaves nothing behind but folders that no table refers to.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from toastline.sources.tables import read_table, table_exists, table_location, write_table

CONTENTS = "contents"
MOST_FOLDERS = 16


class PartedTables:
    """The tables under `root` as of the last finished run, and the names of the runs applied so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.applied: list[str] = []
        self.folders: dict[tuple[str, str], list[str]] = {}
        if table_exists(spark, CONTENTS, root):
            for row in read_table(spark, CONTENTS, root).orderBy("number").collect():
                if row["table_name"] is None:
                    self.applied.append(row["path"])
                else:
                    self.folders.setdefault((row["table_name"], row["part"]), []).append(row["path"])

    def parts(self, table: str) -> set[str]:
        return {part for name, part in self.folders if name == table}

    def read(self, table: str, schema: StructType, parts: Collection[str] | None = None) -> DataFrame:
        """Rows of the given parts, or of all; parts that don't exist have none."""
        paths = [path for (name, part), own in self.folders.items()
                 if name == table and (parts is None or part in parts) for path in own]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, replaced: Iterable[str] = ()) -> dict[str, str]:
        """Add rows to the parts that their column `part` names; `replaced` parts lose their earlier rows.

        Every task writes one file for each part that it has rows of, so rows should come grouped by part
        or the parts be few. Returns the new folder of each part.
        """
        path = f"{table_location(self.spark, table, self.root)}/{uuid.uuid4().hex}"
        rows.write.partitionBy("part").option("compression", "zstd").parquet(path)
        for part in replaced:
            self.folders.pop((table, part), None)
        written = {}
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        found = hadoop.Path(path, "part=*")
        for status in found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []:
            part = status.getPath().getName().removeprefix("part=")
            written[part] = str(status.getPath())
            self.folders.setdefault((table, part), []).append(written[part])
        return written

    def crowded(self, table: str) -> set[str]:
        """Parts that have gathered so many folders that they should be written anew."""
        return {part for (name, part), own in self.folders.items() if name == table and len(own) >= MOST_FOLDERS}

    def commit(self, run: str) -> None:
        """Put all writes since the last commit into effect, under the name of this run."""
        self.applied.append(run)
        rows = [(None, None, name) for name in self.applied]
        rows += [(table, part, path) for (table, part), own in self.folders.items() for path in own]
        contents = self.spark.createDataFrame([(number, *row) for number, row in enumerate(rows)],
                                              "number long, table_name string, part string, path string")
        write_table(contents.coalesce(1), CONTENTS, self.root)
