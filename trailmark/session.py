"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "trailmark",
                  shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI).

    On a cluster, pass the cluster master and a shuffle partition count sized
    to the data; AQE coalesces small partitions and splits skewed joins.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs that write layers or checkpoints put them below this folder, which
    every executor can reach.  The setting is read from the session; the
    caller must set it (a machine-local folder would not survive the loss of
    an executor).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def tune_for_deep_plans(spark: SparkSession) -> None:
    """Settings the attribution plans need on any session.

    The attributed table is a deep plan (windows, unions, joins); Catalyst's
    constraint inference over it costs more planning time than the whole
    execution on small inputs and can exhaust the driver heap, while it adds
    no filter the plans do not already state.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
