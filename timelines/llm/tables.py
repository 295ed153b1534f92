"""Written intermediate tables and Arrow-batch text functions shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from timelines.session import ship_package, stage_root

ROWS_PER_BATCH = 500


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    This cuts the lineage: a lost executor re-reads the table instead of recomputing it. The
    folder is removed when the application ends. Where the session names no checkpoint folder,
    a local run sets a new temporary one; on a cluster that is an error, as executors could not read it.
    """
    spark = df.sparkSession
    root = stage_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timelines-"))
        root = spark.sparkContext.getCheckpointDir()
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def per_text(rows: DataFrame, keep: list[str], fields: T.StructType,
             start: Callable[[], Callable[..., Iterable[tuple]]],
             text: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """Apply a Python function to each whole text, in Arrow batches.

    ``start`` runs once per task and returns the function; that gets a text as UTF-8 bytes (a null
    text as none) and the row's values of ``also``, and returns the rows to emit, which follow the row's
    ``keep`` columns.
    """
    spark = rows.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    source = rows.select(*keep, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("__text"), *also)
    schema = T.StructType([*(source.schema[name] for name in keep), *fields.fields])
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            taken, found = [], []
            for i, values in enumerate(zip(*batch.columns[len(keep):])):
                for row in work(*(v.as_py() for v in values)):
                    taken.append(i)
                    found.append(row)
            kept = [batch.column(i).take(pa.array(taken, pa.int32())) for i in range(len(keep))]
            made = list(zip(*found)) if found else [[] for _ in arrow]
            new = [pa.array(list(v), f.type) for v, f in zip(made, arrow)]
            yield pa.RecordBatch.from_arrays(kept + new, names=schema.names)

    return source.mapInArrow(run, schema)
