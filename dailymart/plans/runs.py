"""Where a job keeps its tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from dailymart.session import new_run_dir
from dailymart.sinks.warehouse import Warehouse


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse of its own for one run: a fresh folder under the cluster's
    shared folder and namespaces no other run uses."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, new_run_dir(spark, label), raw=f"raw_{tag}", mart=f"datamart_{tag}")


def lasting_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse in folder ``root``, which every run and session can go on with."""
    tag = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:10]
    return Warehouse(spark, root, raw=f"raw_{tag}", mart=f"datamart_{tag}")
