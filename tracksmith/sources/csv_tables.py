"""Published tables as CSV reports, and reading such reports back with types.

The original reports are UTF-8 CSV files with a header row of Spanish
column names. Exporting selects the columns a report has (skipping any the
table lacks), renames them to the published headers, and writes values
exactly: RFC 4180 quoting, no trimming, an empty field for null and a
quoted empty string for ''. Reading declares every column's type from the
table schema and casts by name, so text such as ``010303`` or ``None``
is never re-interpreted and integers stay integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracksmith.schemas import PUBLISHED_HEADERS
from tracksmith.sources.catalog import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS


def select_existing(df: DataFrame, wanted: list[str]) -> DataFrame:
    """The wanted columns in the wanted order, skipping those ``df`` does not have."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def rename_published(df: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Rename columns to their published headers; columns without one keep their name."""
    mapping = headers or PUBLISHED_HEADERS
    return df.withColumnsRenamed({c: mapping[c] for c in df.columns if c in mapping})


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None, headers: dict[str, str] | None = None) -> None:
    """Overwrite ``path`` with the table as a headed CSV report."""
    table = select_existing(df, columns) if columns else df
    # Strings are written as they are; other types use Spark's text forms (true/false, ISO times).
    rename_published(table, headers).write.mode("overwrite").options(**{**CSV_WRITE_OPTIONS, "header": "true"}).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, headers: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV report as text and cast each column by name to ``schema``.

    Header names may be published names or column names; columns missing
    from the file come back as nulls of the declared type.
    """
    mapping = headers or PUBLISHED_HEADERS
    raw = spark.read.options(**{**CSV_READ_OPTIONS, "header": "true"}).csv(path)
    by_name = {c: c for c in raw.columns}
    by_name.update({mapping[f.name]: f.name for f in schema.fields if f.name in mapping and mapping[f.name] in raw.columns})
    reverse = {v: k for k, v in by_name.items()}
    cols = []
    for f in schema.fields:
        src = reverse.get(f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.dataType.simpleString() in ("bigint", "int"):
            # Integers written as '7.0' by other tools still read as 7.
            cols.append(F.col(f"`{src}`").try_cast("decimal(38,6)").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
