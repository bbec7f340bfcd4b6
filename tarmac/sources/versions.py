"""Stores whose tables change all at once.

A store is a folder of finished parts, each of which holds some rows of every
table, and a small pointer file that lists the current parts.  A writer first
writes a new part under a name of its own and then replaces the pointer, so a
stop at any point leaves all tables as they were, and readers never see half a
change.  Earlier parts stay for readers that still use them; when to remove
them is for whoever keeps the storage to decide.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

POINTER = "CURRENT"


def _hadoop_path(spark: SparkSession, *parts: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))


def current_parts(spark: SparkSession, store_dir: str) -> list[str]:
    """Paths of the parts that make up the store now, oldest first; none if nothing was ever published."""
    jvm, path = spark.sparkContext._jvm, _hadoop_path(spark, store_dir, POINTER)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        return []
    stream = system.open(path)
    try:
        names = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()
    return [os.path.join(store_dir, name) for name in names]


def new_part(store_dir: str) -> str:
    """Path for a part that is not current yet."""
    return os.path.join(store_dir, f"part-{uuid.uuid4().hex}")


def publish(spark: SparkSession, store_dir: str, parts: list[str]) -> None:
    """Make these parts the store's current ones, in one step."""
    sc = spark.sparkContext
    conf, draft, pointer = sc._jsc.hadoopConfiguration(), _hadoop_path(spark, f"{new_part(store_dir)}.tmp"), _hadoop_path(spark, store_dir, POINTER)
    stream = draft.getFileSystem(conf).create(draft, True)
    stream.write(bytearray("".join(f"{os.path.basename(p)}\n" for p in parts), "utf-8"))
    stream.close()
    rename = sc._jvm.org.apache.hadoop.fs.Options.Rename
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.getFileSystem(conf).getUri(), conf).rename(draft, pointer, options)
