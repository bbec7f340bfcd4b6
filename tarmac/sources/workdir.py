"""Shared work folders.

Jobs that need storage of their own (stream checkpoints, staged copies,
saved models) put it under the folder the cluster names in the session's
``spark.checkpoint.dir``, which every executor can reach.  A machine-local
temporary folder would not survive the loss of the machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A single-machine ``local`` session without one gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
        root = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table of its own in the shared checkpoint folder, and read it from there.

    For wide tables that several steps read: it takes a fraction of the space
    of a checkpoint, and each step reads only the columns it uses.
    """
    path = run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_dir(spark: SparkSession, kind: str, key: str) -> str:
    """Stable folder for ``kind`` state belonging to ``key`` (for example the feeds folder)."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "tarmac", kind, digest)


def run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of ``kind``; never reused."""
    return os.path.join(checkpoint_root(spark), "tarmac", kind, uuid.uuid4().hex)


def path_fingerprint(spark: SparkSession, paths) -> str:
    """Digest of the sizes and modification times of every file under ``paths`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]
