"""Session helpers: where jobs keep checkpoints and side outputs.

Jobs that cut lineage, keep streaming progress or write side outputs (quarantined lines,
split files, matrices) do it under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a session on one machine may leave it unset; its folder is
then inside the SQL warehouse.
Each run takes a fresh sub-folder, so a job never writes over or removes anything it did
not create in the same run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ROOT = "tablelab"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made the context's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf is None and current is None:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        # On one machine, any folder is shared.
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if current is None:
        sc.setCheckpointDir(conf)
    return (conf or current).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint root, with its lineage cut.

    Later jobs read the saved rows instead of recomputing them, and a lost executor does
    not force a recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), _ROOT, *parts, uuid.uuid4().hex])


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for what is started inside the block; afterwards the session has its own again.

    A streaming query keeps the settings that it was started with.
    """
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
