"""Sheet exports: ``;``-separated files with the fields id, flight date, sheet key and scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.schemas import EXPORT_LINE, SHEET_KEY
from airledger.sources.tables import Tables

# A field is either unquoted, or quoted with embedded quotes escaped by doubling.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;"]*+)'
_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}\z"
)
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``id``, the sheet key, ``flight_date`` and ``is_good``.

    A line is valid (``is_good``) if it has exactly four fields, a numeric id and a non-empty key.
    An unparseable date becomes null but does not invalidate the line. Whitespace is not trimmed.
    """
    id_text, date_text, key = (_extract_field(position) for position in (1, 2, 3))
    parsed = lines.withColumns(
        {
            "id": F.when(id_text.rlike(_ID_PATTERN), id_text.cast("long")),
            SHEET_KEY: key,
            "flight_date": F.when(
                date_text.rlike(_ISO_DATE_PATTERN), date_text.try_cast("date")
            ),
        }
    )
    return parsed.withColumn("is_good", F.isnotnull("id") & (F.col(SHEET_KEY) != ""))


def read_export_lines(tables: Tables) -> DataFrame:
    """Read and parse the lines in the export table, skipping each file's header."""
    return parse_export_lines(tables.read_where(EXPORT_LINE, F.col("line_no") != 1))


def scan_csv_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read id, key and date from the valid lines of export files. Headers fail validation."""
    lines = parse_export_lines(spark.read.text(path).toDF("line_text"))
    return lines.filter("is_good").select("id", SHEET_KEY, "flight_date")


def read_exported_sheets(tables: Tables, export_path: str | None = None) -> DataFrame:
    """Read sheet ids, keys and dates from ``export_path`` if given, else from the export table."""
    if export_path:
        return scan_csv_keys(tables.spark, export_path)
    return (
        read_export_lines(tables)
        .filter("is_good")
        .select("id", SHEET_KEY, "flight_date")
    )


def _extract_field(position: int) -> Column:
    """Extract and unquote a field. The result is empty unless the line has exactly four fields."""
    text = F.regexp_extract("line_text", _LINE_PATTERN, position)
    return F.regexp_replace(F.regexp_replace(text, r'\A"|"\z', ""), '""', '"')
