"""First readings per stay, date and feature, maintained as chart rows arrive.

The log is read as a file stream with its declared schema.  A row recorded
more than one day after it was charted is late and ignored.  Per (day window,
stay, feature) the state holds the first value by (chart time, row id) as a
minimum, so exact copies and arrival order cannot change it.  State expires by
when rows arrive, not by when they were charted: files may come in any order
and no on-time row is ever dropped.  A key that comes back after its state
expired starts a new one, which the final minimum over all updates absorbs.

Each micro-batch's updated keys are written under ``updates/batch=<id>``
(rewritten if the batch is replayed after a restart, so nothing is counted
twice); the table of results is the minimum over all updates per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelines.functions import scalars as S
from timelines.operators.dictionary import resolve_dictionary
from timelines.plans import presets as P
from timelines.session import apply_required_conf, stage_root
from timelines.sources.stages import _Fs, _fingerprint
from timelines.sources.tables import read_stream, read_table, table_path

_LATE_US = 86_400_000_000


def stream_root(spark: SparkSession, name: str, data_dir: str, params: dict,
                inputs: list | None = None) -> str:
    """Folder of a stream's checkpoint and output under the shared stage folder."""
    root = stage_root(spark)
    if root is None:
        raise ValueError("streams keep their checkpoint under spark.checkpoint.dir; set it")
    ns = spark.conf.get("spark.timelines.stageNamespace", "default")
    fp = _fingerprint(name, {**params, "source": data_dir}, inputs or [])
    return f"{root.rstrip('/')}/streams/{ns}/{name}/{fp}"


def first_readings_stream(events: DataFrame, names: DataFrame) -> DataFrame:
    """Streaming aggregate: first on-time numeric value per stay, date and feature."""
    on_time = events.filter(
        F.timestamp_diff("MICROSECOND", F.col("chart_time"), F.col("store_time")) <= _LATE_US)
    named = on_time.filter(F.col("value").isNotNull()).join(
        names.select("item_id", F.col("name").alias("feature")), "item_id")
    parsed = S.parse_values(named, "value", "value_num").filter(F.col("value_num").isNotNull())
    timed = parsed.withColumn("arrived", F.current_timestamp())
    return (timed.withWatermark("arrived", "1 hour")
            .groupBy(F.window("arrived", "1 hour").alias("arrival"), "stay_id",
                     F.to_date("chart_time").alias("chart_date"), "feature")
            .agg(F.min(F.struct("chart_time", "row_id", "value_num")).alias("first")))


def run_daily_panel_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                           max_files_per_trigger: int = 1000) -> str:
    """Consume the log as a stream to its end; returns the folder of updates."""
    apply_required_conf(spark)
    path = table_path(data_dir, "chart_events")
    # A folder grows by new files; a table of one file is read anew when it changes.
    replaced = [] if _Fs(spark).is_dir(path) else [_Fs(spark).signature(path)]
    root = root or stream_root(spark, "daily_panel", data_dir, {"v": 2}, replaced)
    names = resolve_dictionary(read_table(spark, data_dir, "item_dictionary"), P.CHART_SOURCE)
    events = read_stream(spark, data_dir, "chart_events", max_files_per_trigger)
    agg = first_readings_stream(events, names)
    updates = f"{root}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("stay_id", "chart_date", "feature", "first")
         .write.mode("overwrite").parquet(f"{updates}/batch={batch_id}"))

    q = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return updates


def streaming_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First value per (stay, date, feature) once the streamed log is consumed."""
    updates = run_daily_panel_stream(spark, data_dir)
    if not _Fs(spark).exists(updates):
        return spark.createDataFrame([], "stay_id bigint, chart_date date, feature string, value double")
    out = spark.read.parquet(updates).groupBy("stay_id", "chart_date", "feature").agg(
        F.min("first").alias("first"))
    return out.select("stay_id", "chart_date", "feature", F.col("first.value_num").alias("value"))
