"""Session helpers: shipping the package to Python workers and scratch folders.

Library functions never create a session; they take one.  Jobs that must cut
lineage or keep state read the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_T = TypeVar("_T")

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session so Python workers can import it."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="motionframe-pkg-")
    archive = os.path.join(target, "motionframe.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and saved models.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint folder).  Only a local session may go without: it uses
    a folder under its warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/motionframe-work"
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`checkpoint_root` for outputs a job keeps between runs."""
    return "/".join([checkpoint_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder; name one under the work folder only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_together(spark: SparkSession, tasks: list[Callable[[], _T]], at_most: int = 4) -> list[_T]:
    """Results of independent tasks, run side by side.

    A model fit is a chain of many small jobs with pauses between them; several
    at once keep the executors busy.
    """
    with ThreadPoolExecutor(at_most) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]
