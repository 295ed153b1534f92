"""Declared schemas of the source tables and typed readers.

Every scan names its schema, so a source file with extra columns or a
different physical order still yields the same typed frame, and Spark prunes
the columns a job does not use before reading them.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.session import stage_root
from timelines.sources.stages import StageStore, _Fs

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "chart_events": _schema(
        ("row_id", _L), ("stay_id", _L), ("item_id", _L), ("chart_time", _TS),
        ("store_time", _TS), ("value", _S)),
    "admissions": _schema(
        ("stay_id", _L), ("person_id", _L), ("admit_time", _TS), ("disch_time", _TS),
        ("death_time", _TS), ("admission_type", _S), ("diagnosis", _S)),
    "patients": _schema(("person_id", _L), ("gender", _S), ("birth_time", _TS)),
    "procedure_events": _schema(
        ("row_id", _L), ("stay_id", _L), ("item_id", _L), ("start_time", _TS),
        ("end_time", _TS), ("value", _D)),
    "diagnoses": _schema(("stay_id", _L), ("seq_num", _I), ("icd9_code", _S)),
    "item_dictionary": _schema(
        ("line_no", _I), ("name", _S), ("row_id", _L), ("item_id", _L), ("label", _S),
        ("abbreviation", _S), ("db_source", _S), ("links_to", _S), ("unit_name", _S),
        ("param_type", _S)),
    "item_catalog": _schema(
        ("item_id", _L), ("label", _S), ("category", _S), ("unit_name", _S), ("links_to", _S)),
    "registry_patients": _schema(
        ("pin", _S), ("sex", _S), ("weight", _D), ("age_five_year_intervals", _D),
        ("comorbidity_obesity", _I), ("comorbidity_asthma", _I),
        ("comorbidity_chronic_cardiac_disease", _I), ("comorbidity_chronic_kidney_disease", _I),
        ("final_outcome_death", _I), ("final_outcome_unknown", _I),
        ("date_admission", _DATE), ("date_discharge", _DATE), ("date_outcome", _DATE)),
    "registry_daily": _schema(
        ("pin", _S), ("date_daily", _DATE), ("day", _I), ("serum_creatinine", _D),
        ("haemoglobin", _D), ("platelet_count", _D), ("glucose", _D), ("sao2", _D),
        ("systolic_pressure", _D), ("diastolic_pressure", _D), ("blood_urea_nitrogen", _D),
        ("ph", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               cols: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table with its declared schema, optionally projected."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*(cols or schema.fieldNames()))


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             headers: dict[str, str] | None = None) -> DataFrame:
    """Headed CSV files, plain or compressed, as typed columns found by their header names.

    ``path`` is a file, a folder of files or a pattern.  Each file may have its own column
    order and further columns; ``headers`` gives header names that differ from the
    schema's.  Records may span lines, with quotes doubled in quoted text.  An empty field is
    NULL, ``""`` an empty text; text that doesn't fit its column's type is NULL too.  Times may
    have fractions of a second.  Files are read in parallel, each in one task.
    """
    fs = _Fs(spark)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in fs.files(path):
        if line := fs.first_line(file):
            layouts.setdefault(tuple(next(csv.reader([line.lstrip("\ufeff")]))), []).append(file)
    if not layouts:
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    parts = []
    for names, files in layouts.items():
        text = (spark.read.schema(T.StructType([T.StructField(f"c{i}", _S) for i in range(len(names))]))
                .options(header=True, multiLine=True, quote='"', escape='"', nullValue="\0", emptyValue="",
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
                .csv(files))
        at = {name: f"c{i}" for i, name in enumerate(names)}
        wanted = {f.name: (headers or {}).get(f.name, f.name) for f in schema.fields}
        if missing := [h for h in wanted.values() if h not in at]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        parts.append(text.select(*[F.col(at[wanted[f.name]]).try_cast(f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def import_exports(spark: SparkSession, export_dir: str, names: list[str],
                   headers: dict[str, dict[str, str]] | None = None) -> str:
    """Turn CSV exports into a folder of typed tables, and return that folder.

    A table's export is ``<name>`` in ``export_dir``: a folder of files, or files that
    begin so and go on with ``.csv``.  Tables are written once under the shared
    checkpoint folder and serve later jobs while the files and ``headers`` stay the same.
    """
    root = stage_root(spark)
    if root is None:
        raise ValueError("typed tables are written under spark.checkpoint.dir; set it")
    store = StageStore(spark, root)
    fs, paths = _Fs(spark), {n: f"{export_dir.rstrip('/')}/{n}" for n in names}
    paths = {n: p if fs.exists(p) else f"{p}.csv*" for n, p in paths.items()}
    files = [f for p in paths.values() for f in fs.files(p)]
    folder = store.stage_path("imported_exports", {"headers": headers or {}, "tables": names}, files)
    for name, path in paths.items():
        store.write_once(table_path(folder, name), lambda: read_csv(spark, path, SCHEMAS[name], (headers or {}).get(name)))
    return folder


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
                ) -> DataFrame:
    """A table as a file stream with its declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if _Fs(spark).is_dir(path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)
