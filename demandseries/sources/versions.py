"""Tables that change in whole versions.

A folder holds one or more tables. Their rows lie in parts, each a folder of
Parquet files that is written once and never changed. A version is a small file
that lists the parts of all tables. An update writes new parts first and then
publishes a version that lists them beside the parts it leaves as they are, by
renaming one file. Readers therefore see all of an update or nothing of it, an
update that stops midway leaves the last version as it was, and earlier versions
stay readable. One writer at a time may publish.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PART = "version_part"
NO_VALUE = "none"


class Version:
    """The parts of each table by the value they hold, and notes of the writer."""

    def __init__(self, number: int = 0, parts: dict[str, dict[str, str]] | None = None,
                 notes: dict[str, object] | None = None) -> None:
        self.number, self.parts, self.notes = number, parts or {}, notes or {}


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all published versions, oldest first."""
    folder, fs = _folder(spark, os.path.join(root, "versions"))
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """One published version, by default the last; before the first, one without parts."""
    if number is None:
        number = max(published_versions(spark, root), default=0)
        if not number:
            return Version()
    text = spark.read.text(os.path.join(root, "versions", f"{number:09d}.json"), wholetext=True).first()[0]
    return Version(number, **json.loads(text))


def publish(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` the one that readers see, in one step."""
    name = os.path.join(root, "versions", f"{version.number:09d}.json")
    final, fs = _folder(spark, name)
    if fs.exists(final):
        raise FileExistsError(f"version {version.number} of {root} is published already")
    draft, _ = _folder(spark, os.path.join(root, "drafts", uuid.uuid4().hex))
    fs.mkdirs(final.getParent())
    out = fs.create(draft)
    out.write(bytearray(json.dumps({"parts": version.parts, "notes": version.notes}), "utf-8"))
    out.close()
    if not fs.rename(draft, final):
        raise OSError(f"could not publish version {version.number} of {root}")


def write_part(rows: DataFrame, root: str, table: str) -> str:
    """Write ``rows`` as one new part; returns its folder."""
    folder = os.path.join("parts", f"{table}-{uuid.uuid4().hex}")
    rows.write.parquet(os.path.join(root, folder))
    return folder


def write_parts(rows: DataFrame, root: str, table: str, part: str) -> dict[str, str]:
    """Write ``rows`` as new parts, one for each value of the expression ``part``; returns their folders by value.

    The values name folders: use few, such as months or ranges of ids. NULL is
    the value ``NO_VALUE``.
    """
    spark, folder = rows.sparkSession, os.path.join("parts", f"{table}-{uuid.uuid4().hex}")
    (rows.withColumn(_PART, F.coalesce(F.expr(part).cast("string"), F.lit(NO_VALUE)))
     .write.partitionBy(_PART).parquet(os.path.join(root, folder)))
    path, fs = _folder(spark, os.path.join(root, folder))
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return {name.removeprefix(f"{_PART}="): os.path.join(folder, name) for name in names}


def read_parts(spark: SparkSession, root: str, version: Version, table: str, schema: str | StructType,
               values: list[str] | None = None) -> DataFrame:
    """Rows of a table in ``version``, of all its parts or those of the given values."""
    parts = version.parts.get(table, {})
    folders = [folder for value, folder in parts.items() if values is None or value in values]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(os.path.join(root, folder) for folder in folders))
