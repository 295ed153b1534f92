"""Each job with reference SQL returns what the SQL states (DuckDB over the same files)."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from timelines.plans import clinical, profiling, registry, risk
from timelines.plans.oracles import ORACLE_SQL

JOBS = {
    "ingest_chart_events": clinical.ingest_chart_events,
    "resolve_item_dictionary": clinical.resolve_item_dictionary,
    "clean_measurements": clinical.clean_measurements,
    "stay_details": clinical.stay_details,
    "first_procedures": clinical.first_procedures,
    "diagnosis_flags": clinical.diagnosis_flags,
    "diagnosis_flag_prevalence": clinical.diagnosis_flag_prevalence,
    "build_daily_panel": clinical.build_daily_panel,
    "build_cohort": clinical.build_cohort,
    "cohort_stage_counts": clinical.cohort_stage_counts,
    "observed_through_discharge_panel": clinical.observed_through_discharge_panel,
    "chart_quality_report": profiling.chart_quality_report,
    "value_parsing_audit": profiling.value_parsing_audit,
    "item_frequency": profiling.item_frequency,
    "item_day_coverage": profiling.item_day_coverage,
    "completeness_curve": profiling.completeness_curve,
}
for name in ORACLE_SQL:
    if name not in JOBS:
        JOBS[name] = next(getattr(m, name) for m in (clinical, profiling, registry, risk) if hasattr(m, name))


def _text(v) -> str | None:
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, np.floating)):
        return f"{v:.6g}"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date().isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        out[c] = [_text(v) for v in df[c].astype(object)]
    return out.astype(str).sort_values(list(out.columns)).reset_index(drop=True)


def _con(data_dir: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_equals_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    got = JOBS[name](spark, data_dir).toPandas()
    want = _con(data_dir).execute(ORACLE_SQL[name]).df()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns), name
    pd.testing.assert_frame_equal(_norm(got[cols]), _norm(want[cols]))
