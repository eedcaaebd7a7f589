"""Binary files written by tasks into a shared folder and read back through Spark.

A task writes each file under a name of its own and reports it in a row of the
manifest.  When a task runs again after a lost executor, it writes new files;
only those in the manifest of the finished run are read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_file(folder: str, suffix: str, content: bytes) -> str:
    """Write ``content`` to a new file below ``folder`` (a path or URI) and return its name."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(content)
    return name


def read_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """(name, content) of the files below ``folder`` that ``manifest`` names."""
    name = F.element_at(F.split("path", "/"), -1)
    kept = [r["name"] for r in manifest.select("name").toLocalIterator()]
    if not kept:
        return spark.createDataFrame([], "name string, content binary")
    return (spark.read.format("binaryFile").load([f"{folder}/{n}" for n in kept])
                 .select(name.alias("name"), "content"))
