"""Where jobs keep intermediate and scratch output.

Jobs that cut lineage or stage files use the shared folder named by the session's
``spark.checkpoint.dir`` so every executor can read what another wrote, and lost executors never lose
the only copy. When the setting is absent, a ``_checkpoints`` folder under the session's warehouse
(``spark.sql.warehouse.dir``, the other shared location every session names) is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering ``spark.checkpoint.dir`` (or the warehouse
    fallback) with the context on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
