"""Run numpy and Arrow code inside Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shopfloor
from shopfloor.sources.folders import Folder, shared_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
MAX_TASKS = 100_000

type Columns = Mapping[str, object]


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's existing columns."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def build_arrow_udf_column(
    spark: SparkSession,
    func: Callable[..., Columns],
    inputs: list[Column],
    schema: str,
    pinned: bool = False,
) -> Column:
    """Build a struct column with an Arrow UDF. ``func`` maps one Arrow array per input to the fields of ``schema``.

    Catalyst inlines an expression into downstream filters on it, which here costs a second Python worker per task.
    Set ``pinned`` to mark the UDF as nondeterministic, so that it is evaluated only at this point in the plan.
    """
    arrow_schema = prepare_session(spark, schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        return pa.RecordBatch.from_pydict(func(*arrays), arrow_schema).to_struct_array()

    udf = F.arrow_udf(compute, StructType.fromDDL(schema))
    return (udf.asNondeterministic() if pinned else udf)(*inputs)


def add_columns(
    df: DataFrame, func: Callable[..., Columns], inputs: list[Column], schema: str
) -> DataFrame:
    """Add the struct fields from ``build_arrow_udf_column`` as columns. Only the input columns leave the JVM."""
    struct_col = build_arrow_udf_column(df.sparkSession, func, inputs, schema)
    return df.withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(schema).names}
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Transform each partition by applying ``func`` to its iterator of Arrow batches."""
    arrow_schema = prepare_session(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _use_system_memory_pool()
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Transform each Arrow batch into the columns that ``func`` returns for it."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield rows one at a time, without copying their values out of the Arrow buffers."""
    for batch in batches:
        yield from batch.to_struct_array()


def get_task_count(num_work_units: int) -> int:
    """Return the number of tasks to use for work units whose size in bytes understates their processing time."""
    return min(2 * max(num_work_units, 1), MAX_TASKS)


def prepare_session(spark: SparkSession, schema: str) -> pa.Schema:
    """Configure a session to run this package in its Python workers, and return ``schema`` as an Arrow schema.

    Processing a batch takes many times its size in memory, so the batch size is set below Spark's default unless the
    session already configures one.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _use_system_memory_pool() -> None:
    """Use the system allocator. Workers are reused across tasks, and Arrow's pool would retain memory numpy needs."""
    pa.set_memory_pool(pa.system_memory_pool())


@cache
def _ship_package(spark: SparkSession) -> None:
    """Distribute the source files to the executors, so that they do not need the package installed."""
    package_dir = Path(shopfloor.__file__).parent
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was imported from an archive that Spark already distributes.
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Folder(spark, shared_folder(spark)) / f"shopfloor-{uuid4().hex}.zip"
    target.write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(target.path)
