"""Landing file feeds in the raw layer without touching their values.

CSV feeds are read with every column as text, so dirty amounts and dates
survive for the Silver parsers; clickstream files are kept as raw lines, so a
broken line reaches the quarantine instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.dated import write_dated_partition

SUPPLIER_CSV_COLUMNS = ("product_id", "supplier_name", "supplier_cost", "effective_date")
MARKETING_CSV_COLUMNS = ("spend_date", "campaign", "channel", "clicks", "spend_amount")


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_feed(spark: SparkSession, landing_dir: str, columns: Sequence[str]) -> DataFrame:
    """The ``.csv`` files of a landing folder, every column as text, values unchanged.

    Other files in the folder are skipped. Quotes inside a quoted field are
    doubled, as in RFC 4180. Empty fields, quoted or not, read as NULL.
    """
    df = (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv")
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(landing_dir)
    )
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def ingest_csv(spark: SparkSession, landing_dir: str, table_root: str, columns: Sequence[str], run_date) -> None:
    """Store a landing folder's CSV rows as the raw table's ``run_date`` folder, replacing that day."""
    write_dated_partition(read_csv_feed(spark, landing_dir, columns), table_root, run_date)


def read_json_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every line of the files as text: empty, truncated and repeated lines included."""
    return spark.read.option("lineSep", "\n").option("wholetext", False).text(landing_dir)


def ingest_json_lines(spark: SparkSession, landing_dir: str, table_root: str, run_date) -> None:
    """Store one day's clickstream lines verbatim as the raw table's ``run_date`` folder."""
    write_dated_partition(read_json_lines(spark, landing_dir), table_root, run_date)


def read_json_line_days(spark: SparkSession, landing_root: str) -> DataFrame:
    """Lines of a landing root holding one ``ingest_date=YYYY-MM-DD`` folder per day."""
    lines = spark.read.option("lineSep", "\n").option("basePath", landing_root).text(landing_root)
    return lines.withColumn("ingest_date", F.col("ingest_date").cast("date"))


def ingest_json_line_days(spark: SparkSession, landing_root: str, table_root: str) -> None:
    """Backfill: copy every day folder of a landing root, replacing exactly those days."""
    from ledgerline.sources.dated import write_dated_partitions

    write_dated_partitions(read_json_line_days(spark, landing_root), table_root)
