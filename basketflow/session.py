"""Session-level settings the jobs depend on.

The caller owns the ``SparkSession``.  Jobs only read its settings, with one
exception: exact global ranking cuts lineage with ``DataFrame.checkpoint``,
which needs a checkpoint folder.  The folder named by ``spark.checkpoint.dir``
(or already set on the context) is used; only when neither exists do we set
one, inside the session's warehouse, which is shared storage on a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one only if none is named.

    Intermediate tables are written below it.  Sessions without a
    SparkContext (Spark Connect) use the configured folder directly.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    if sc is None:
        return configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings of the session and restore their former values at the end."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
