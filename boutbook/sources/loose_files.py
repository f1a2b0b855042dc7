"""Whole-file readers that load a directory as one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.functions.charsets import decode_bodies


def list_scan_paths(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, taken from Spark's file index.

    This includes empty files, which the scan itself never opens and therefore cannot report.
    """
    spark = scan.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        scan._jdf.inputFiles()
    ).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    )
    # Normalize URIs: the file index reports file:///a where the scan reports file:/a.
    return paths.selectExpr("replace(value, ':///', ':/') AS path")


def _read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<stem>.html`` files recursively as ``path``, ``stem``, ``modified_at`` and ``body``.

    Spark never opens empty files, so their ``modified_at`` is null.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.html", recursiveFileLookup=True
    )
    nonempty = files.selectExpr(
        "_metadata.file_path AS path",
        "modificationTime AS modified_at",
        "content AS body",
    )
    empty = (
        list_scan_paths(files)
        .join(nonempty, "path", "left_anti")
        .withColumn("body", F.lit(b""))
    )
    stem = _url_decode(F.regexp_extract("path", r"([^/]*)\.html$", 1))
    return nonempty.unionByName(empty, allowMissingColumns=True).withColumn(
        "stem", stem
    )


def _url_decode(text: Column) -> Column:
    """Decode percent-encoded text, returning it unchanged if the encoding is malformed."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_html_files(
    spark: SparkSession, folder: str, encoding: str | None = None
) -> DataFrame:
    """Read saved pages named ``<page_no>.html`` and decode them with ``decode_bodies``.

    Returns ``page_no``, ``html``, ``n_bytes`` (UTF-8 size), ``path``, ``encoding`` and ``error``.
    """
    return decode_bodies(_read_saved_pages(spark, folder), encoding).selectExpr(
        "try_cast(stem AS bigint) AS page_no",
        "html",
        "bigint(octet_length(html)) AS n_bytes",
        "path",
        "encoding",
        "error",
    )


def read_saved_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages saved as ``<percent-encoded url>.html`` as a download log with a binary ``body``.

    ``fetched_at`` is the file's modification time. Empty files get the epoch, so they rank oldest.
    """
    return _read_saved_pages(spark, folder).select(
        F.xxhash64("path", "modified_at").alias("fetch_id"),
        _url_decode(F.col("stem")).alias("url"),
        F.expr("coalesce(modified_at, timestamp_seconds(0)) AS fetched_at"),
        F.expr("int(NULL) AS status"),
        "body",
    )
