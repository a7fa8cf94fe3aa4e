"""Loading, validating and exporting the till feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.ingest import clean_lines, quarantine_report as _quarantine_report
from basketlens.operators.ingest import with_reason
from basketlens.operators import sales as D
from basketlens.plans.common import lines, rules_of, timed_lines
from basketlens.sources.exports import export_tables, read_csv, write_csv, write_json
from basketlens.sources.lines import with_sale_time
from basketlens.sources.runs import new_run, publish, table_dir
from basketlens.sources.tables import LINES_SCHEMA
from basketlens.sources.workspace import new_run_dir


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The till feed exactly as stored, with its declared schema."""
    return lines(spark, tables_dir)


def parse_timestamps(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """All lines plus ``ts``; unparsable times are null, or fail the job when strict."""
    return with_sale_time(lines(spark, tables_dir), strict=strict)


def ingest(lines_df: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate lines and return the clean ones and the quarantine.

    The feed is read and parsed once: one write puts each line into partition
    ``outcome=clean`` or ``outcome=quarantine`` of a new run, which replaces both at once.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked = publish(with_reason(lines_df).withColumn("outcome", outcome), out_dir, "outcome")
    return clean_lines(checked.where("outcome = 'clean'")), checked.where("outcome = 'quarantine'").drop("outcome")


def ingest_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, write clean lines and the quarantine; return the clean lines."""
    clean, _ = ingest(lines(spark, tables_dir), out_dir or table_dir(spark, "ingested_lines", tables_dir))
    return clean


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the ingest rejects, per reason."""
    return _quarantine_report(lines(spark, tables_dir))


def export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all lines to a CSV folder with header; return the folder read back."""
    path = out_dir or new_run_dir(spark, "export_csv")
    write_csv(lines(spark, tables_dir), path)
    return read_csv(spark, path, LINES_SCHEMA)


def export_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all lines as JSON Lines (nulls kept, epoch-ms times); return them read back.

    Files are gzipped: every row repeats the column names, so plain text takes several times the space.
    """
    path = out_dir or new_run_dir(spark, "export_json")
    write_json(lines(spark, tables_dir), path, "gzip")
    schema = T.StructType(
        [f for f in LINES_SCHEMA.fields if f.name != "arrived_at"]
        + [T.StructField("arrived_at_ms", T.LongType())]
    )
    return spark.read.schema(schema).json(path)


def export_bundle(spark: SparkSession, tables_dir: str, fmt: str = "csv", out_dir: str | None = None) -> DataFrame:
    """Export all lines and the rules at support 0.01 / confidence 0.2 as two named tables."""
    from basketlens.sources.exports import FORMATS

    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; use one of {', '.join(FORMATS)}")
    all_lines = lines(spark, tables_dir)
    rules = rules_of(all_lines, 0.01, 0.2)
    return export_tables({"lines": all_lines, "rules": rules}, out_dir or new_run_dir(spark, "export"), fmt)


def nightly_daily_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recount all history into daily line statistics, written as CSV; the newest run replaces the last one."""
    path = new_run(out_dir or table_dir(spark, "daily_report", tables_dir))
    write_csv(D.daily_stats(timed_lines(spark, tables_dir)), path)
    schema = "date date, transaction_lines bigint, item_lines bigint"
    return spark.read.options(header="true").schema(schema).csv(path)
