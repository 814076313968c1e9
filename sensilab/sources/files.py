"""File sources and sinks used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A JSON-lines document collection. Without ``schema`` the schema is detected from the
    documents (whole numbers become bigint, text string, absent fields null)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_documents(df: DataFrame, path: str, drop: Sequence[str] = ("_id", "_rev")) -> str:
    """Write rows as JSON documents into a new folder, without the store's own id fields.

    Writing into an existing folder fails (no mixing of collections). Null fields are left out
    of each document."""
    df.drop(*[c for c in drop if c in df.columns]).write.mode("errorifexists").json(path)
    return path


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet", compression: str | None = None) -> str:
    """Write ``df`` as exactly one data file in a new folder; fails if the folder exists.

    A single file is the point of this sink (a hand-off artefact), so one task writes it. The shuffle
    before it lets the steps that make the rows run in parallel."""
    writer = df.repartition(1).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.format(fmt).save(path)
    return path


def read_json_arrays(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Files that each hold one JSON array of records, one row per array element. Each file is
    parsed whole, so the parallelism is one task per file."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_labelled_tree(spark: SparkSession, root: str, schema: StructType | str, sep: str = " ",
                       dir_glob: str = "*_*") -> DataFrame:
    """Headerless delimited files laid out as ``root/<class>/<source>``.

    Only folders matching ``dir_glob`` are read. Adds ``class`` (folder name), ``source`` (file
    name, exactly as on disk) and ``line`` (1-based line number in its file, counting blank
    lines). Fields that do not parse as the declared type become null. All files are read in one
    scan; lines are numbered per file with a window over the file, which is one recording.
    """
    text = spark.read.text(f"{root.rstrip('/')}/{dir_glob}/*")
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    decode = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    rows = text.select(
        F.from_csv("value", schema if isinstance(schema, str) else schema.simpleString()[7:-1].replace(":", " "), {"sep": sep}).alias("r"),
        path.alias("_path"),
        decode(F.element_at(parts, -1)).alias("source"),
        decode(F.element_at(parts, -2)).alias("class"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"))
    line = F.row_number().over(Window.partitionBy("_path").orderBy("_start", "_seq")).cast("int")
    return rows.select("source", line.alias("line"), "class", "r.*")
