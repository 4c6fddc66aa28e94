"""Where jobs keep intermediate and output data.

Lineage is cut, and scratch output written, only under the shared folder the
cluster names in ``spark.checkpoint.dir``, never on a machine-local disk. A
folder is set here only for a session in one process, as in local tests; on a cluster a
missing setting is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        root = tempfile.mkdtemp(prefix="batchwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/batchwise/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded plan.

    Reliable checkpoints survive lost executors, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fanout_partitions(spark: SparkSession) -> int:
    """Partitions for the inputs of a join whose output is far larger than its
    inputs (pair generation, sparse matrix products).

    Adaptive execution sizes partitions by input bytes, so it would merge the
    small inputs of such a join into a few tasks that then produce all of the
    output. A fixed count at least the cluster's parallelism keeps every core
    busy.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 2 * spark.sparkContext.defaultParallelism)
