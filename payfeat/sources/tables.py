"""Table input and output with declared schemas.

``read_declared`` checks the stored schema against the declared one before reading, so a
missing or retyped column fails the job instead of turning into nulls or a silent cast.
Jobs that keep state between runs (stored tables, stream checkpoints) place it under the
cluster's shared ``spark.checkpoint.dir``; ``work_root`` reads that setting and only sets a
private folder of its own when it is unset and Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` after checking that every declared column is stored as declared.

    Only the file footers are inspected for the check; the scan itself uses the declared
    schema, so column pruning and filter pushdown work as usual.
    """
    found = spark.read.format(fmt).load(path).schema
    _check_schema(found, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet folder (never a single file), replacing earlier output by default."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. When it is unset and Spark runs in
    local mode, a fresh private folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables and checkpoints")
        root = tempfile.mkdtemp(prefix="payfeat-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def table_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable location of a job's stored table, keyed by the job name and its input paths.

    The same job over the same inputs finds the same folder again, which is what lets a
    stopped job resume.
    """
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/payfeat/{job}/{digest}"
