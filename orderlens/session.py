"""Session settings and lineage checkpoints.

The settings here are what the jobs assume: adaptive execution (coalescing small
shuffle partitions, splitting skewed join partitions), a UTC session zone so that
``TIMESTAMP_NTZ`` arithmetic never depends on the machine, and ANSI arithmetic.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "orderlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults; the web UI stays off unless asked for.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the cluster names, or None when unset."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Jobs call this before running several actions over one expensive input, so
    that a lost executor re-reads the checkpoint instead of recomputing the
    joins. Only local sessions may leave the folder unset.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder where jobs that must write tables put them.

    ``orderlens.output.dir`` wins when set; otherwise a subfolder of the shared
    checkpoint folder the cluster names. There is no machine-local fallback.
    """
    explicit = spark.conf.get("orderlens.output.dir", None)
    if explicit:
        return explicit
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set orderlens.output.dir or spark.checkpoint.dir to a shared folder")
        # Local mode: the machine's own disk is the whole cluster's storage.
        base = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set("orderlens.output.dir", base)
    return base.rstrip("/") + "/orderlens-output"


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    import uuid

    return f"{output_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
