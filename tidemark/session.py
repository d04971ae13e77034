"""Session construction and the shared scratch folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tidemark session wants: adaptive execution (runtime join
# strategy, partition coalescing, skew splitting), UTC session time, no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with tidemark's defaults.

    On a cluster leave ``master`` unset and let spark-submit supply it; set
    ``spark.checkpoint.dir`` to a shared folder so iterative operators and
    streaming jobs can persist state there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Folder for checkpoints, streaming state and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one, else the
    context's checkpoint folder. Only a local-mode session (where the machine
    is the whole cluster) falls back to a fresh temporary folder; on a real
    cluster a missing setting is an error, because executors could not share
    a machine-local path.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tidemark-scratch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "round") -> DataFrame:
    """Store ``df`` as a Parquet table in the shared scratch folder and read it back.

    Iterative operators call this once per round so their plans stay the same
    size however many rounds run, and a lost executor costs one round, not
    the whole history. One job writes the table; reading it back is a plain
    columnar scan.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def deal(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt over the shuffle partitions by ``column``.

    Kept with ``persist``, it stays where it is when other tables are joined on that column, from
    the second use on: Spark knows its place only once it is filled. An iterative operator so saves a shuffle of its largest table in every round.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)
