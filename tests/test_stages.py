"""Written stages: reuse, rebuild on a parameter change, and the CSV hand-off."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import functions as F

from timelines.plans.clinical import ClinicalJobs
from timelines.plans import clinical
from timelines.plans import presets as P
from timelines.sources.stages import StageStore, current_version, export_csv, load_artifact, save_artifact


def test_stage_is_reused_and_rebuilt_on_new_parameters(spark):
    root = tempfile.mkdtemp(prefix="stages-")
    store = StageStore(spark, root)
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("x", F.col("id") * 2)

    a = store.materialize("demo", build, {"p": 1})
    b = store.materialize("demo", build, {"p": 1})
    assert len(calls) == 1 and a.count() == b.count() == 5
    store.materialize("demo", build, {"p": 2})
    assert len(calls) == 2


def test_export_csv_round_trip_and_replacement(spark, tmp_path):
    out = str(tmp_path / "cohort")
    df = spark.createDataFrame([(1, 2.0000049, None, "x"), (2, -1.123456789, 3.5, None)],
                               "id long, a double, b double, s string")
    folder = export_csv(df, out, decimals=5, header_names={"a": "A col"})
    assert current_version(spark, out) == folder
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")]
    back = pd.concat([pd.read_csv(f) for f in files]).sort_values("id").reset_index(drop=True)
    assert list(back.columns) == ["id", "A col", "b", "s"]
    assert back["A col"].tolist() == pytest.approx([2.0000049, -1.123456789], abs=5e-6)
    assert pd.isna(back.loc[0, "b"])
    text = "".join(open(f).read() for f in files)
    assert "2.00000" in text and "-1.12346" in text
    assert export_csv(df, out, decimals=5) == current_version(spark, out) != folder


def test_readers_never_miss_a_table_that_is_replaced(spark, tmp_path):
    path, stop = str(tmp_path / "saved"), []
    with pytest.raises(FileNotFoundError):
        load_artifact(spark, path)
    save_artifact(spark.range(1), path)

    def read():
        seen = []
        while not stop:
            seen.append(load_artifact(spark, path).count())
        return seen

    with ThreadPoolExecutor(1) as pool:
        seen = pool.submit(read)
        for n in range(2, 8):
            save_artifact(spark.range(n), path)
        stop.append(True)
        assert seen.result() == sorted(seen.result())
    assert load_artifact(spark, path).count() == 7


def test_a_changed_setting_rebuilds_the_cohort(spark, sf001, monkeypatch, caplog):
    before = ClinicalJobs.of(spark, sf001).cohort.count()
    monkeypatch.setattr(P, "OUTLIER_LIMIT", 1.0)
    with caplog.at_level("INFO", "timelines"):
        assert 0 < clinical.build_cohort(spark, sf001).count() < before
    said = " ".join(caplog.messages)
    assert all(stage in said for stage in ("non_negative", "complete", "final_day", "no_outliers"))


def test_parallel_callers_build_a_stage_once(spark, tmp_path):
    store, built = StageStore(spark, str(tmp_path)), []

    def build():
        built.append(1)
        return spark.range(5)

    with ThreadPoolExecutor(6) as pool:
        counts = list(pool.map(lambda _: store.materialize("five", build).count(), range(6)))
    assert counts == [5] * 6 and len(built) == 1


def test_changed_files_are_seen_in_the_same_session(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t.parquet"))
    before = ClinicalJobs.of(spark, str(tmp_path))
    assert ClinicalJobs.of(spark, str(tmp_path)) is before
    spark.range(9).write.mode("overwrite").parquet(str(tmp_path / "t.parquet"))
    assert ClinicalJobs.of(spark, str(tmp_path)) is not before
