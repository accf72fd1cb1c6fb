"""Where jobs put their outputs when the caller names no folder.

Outputs default to a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so every executor
and a restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from dealcraft.operators.lineage import checkpoint_dir


def model_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps its models for the tables in ``data_dir``, the same in every run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if base is None:
        raise ValueError(f"{job}: no output folder given and spark.checkpoint.dir is not set")
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/dealcraft-models/{job}-{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise ValueError(
            f"{job}: no output folder given and spark.checkpoint.dir is not set"
        )
    return f"{base.rstrip('/')}/dealcraft-runs/{job}-{uuid.uuid4().hex}"
