"""A Parquet table on shared storage that deliveries bring up to date.

Rows are grouped by a key, such as the lines of an invoice; a delivered key
replaces all rows that the table had for it.  The table is split into parts
(months, say).  A delivery writes new versions of the parts it changes to a
folder of its own, then a list of all current parts.  Readers follow the newest
complete list, so a delivery counts as a whole or not at all, and one that
failed midway can be applied again.  Only one delivery may run at a time.
Replaced versions stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import folder_names

PART = "__part"


class DeliveredTable:
    """The table in folder ``path``, split by the text that ``part`` gives for a row; it changes with ``apply`` only."""

    def __init__(self, spark: SparkSession, path: str, key: str, part: Column):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.part = F.coalesce(part.cast("string"), F.lit("none"))

    def _lists(self) -> list[int]:
        lists = f"{self.path}/lists"
        return sorted(int(name) for name in folder_names(self.spark, lists)
                      if "_SUCCESS" in folder_names(self.spark, f"{lists}/{name}"))

    def parts(self) -> dict[str, str]:
        """Folder of the current version of each part."""
        lists = self._lists()
        if not lists:
            return {}
        rows = self.spark.read.schema("part string, folder string").parquet(f"{self.path}/lists/{lists[-1]}").collect()
        return {row.part: row.folder for row in rows}

    def _read(self, parts: dict[str, str], schema) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.parquet(*parts.values()) if parts else self.spark.createDataFrame([], schema)

    def read(self, schema) -> DataFrame:
        """All current rows; ``schema`` is that of the deliveries."""
        return self._read(self.parts(), schema)

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Add rows to ``folder``, split into parts; gives the folder of each part there."""
        rows.withColumn(PART, self.part).write.mode("append").partitionBy(PART).parquet(folder)
        return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in folder_names(self.spark, folder)
                if name.startswith(f"{PART}=")}

    def apply(self, delivery: DataFrame) -> None:
        """Replace the rows of all delivered keys by the delivered rows.

        The delivery is read once, to store it; its keys come from the stored rows.  Only parts that hold a
        delivered key, or receive rows, are written anew.
        """
        current, schema = self.parts(), delivery.schema
        folder = f"{self.path}/rows/{uuid.uuid4().hex}"
        written = self._write(delivery, folder)
        keys = self._read(written, schema).select(F.col(self.key).alias("__key")).distinct()
        same = F.col(self.key).eqNullSafe(F.col("__key"))
        held = self._read(current, schema).join(keys, same, "left_semi").select(self.part.alias("part"))
        changed = written.keys() | {row.part for row in held.distinct().collect()}
        if rewritten := {p: f for p, f in current.items() if p in changed}:
            written = self._write(self._read(rewritten, schema).join(keys, same, "left_anti"), folder)

        parts = {p: f for p, f in current.items() if p not in changed} | written
        number = max([int(name) for name in folder_names(self.spark, f"{self.path}/lists")], default=0) + 1
        self.spark.createDataFrame(list(parts.items()), "part string, folder string").coalesce(1).write.parquet(
            f"{self.path}/lists/{number}")
