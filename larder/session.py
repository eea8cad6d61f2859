"""Session-level helpers: where jobs put the files they write.

Jobs that materialize results (snapshots, extracts, exports, streaming targets)
write under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting. Each call gets a fresh, uniquely named folder,
so concurrent or repeated runs never overwrite one another and nothing that a
caller passed in is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    The folder comes from ``spark.checkpoint.dir``. When it is unset, a session on
    one machine uses a ``_larder`` folder inside the SQL warehouse location; on a
    cluster this raises an error, since that location may be local to a machine.
    The folder is registered so that ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage to run on {master}")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_larder"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, named after ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
