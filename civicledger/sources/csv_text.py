"""CSV files: an exact round trip of our own, exports of other tools, and files for them.

For the round trip, Spark's CSV defaults do not do: they trim spaces on write, escape quotes with a backslash and
read an empty string back as NULL. The options here keep leading and trailing
spaces, double embedded quotes and write timestamps with microseconds. NULL is
written as the marker ``\\N``, and backslashes and line breaks in a text as other
markers. So no value can be mistaken for NULL, an empty string stays empty, and
every line is a record: Spark can split large files over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger.operators.columns import normalize_headers
from civicledger.operators.running import accumulated, plus

NULL_MARK = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


#: Characters that would end a record or start a mark, and what stands for them.
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}


def _escape(c):
    for character, mark in ESCAPES.items():
        c = F.replace(c, F.lit(character), F.lit(mark))
    return c


def _unescape(c):
    # Backslashes last, so that those of a text form no mark with what follows them.
    for character, mark in reversed(ESCAPES.items()):
        c = F.replace(c, F.lit(mark), F.lit(character))
    return c


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row, one file per task."""
    out = df.select(*[_escape(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                      else F.col(f.name) for f in df.schema.fields])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by ``write_csv_table`` with a declared schema."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return df.select(*[_unescape(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in schema.fields])


# Options for CSV exports made by other tools: a header row, quotes doubled
# inside quoted cells, cells that span lines, spaces kept as typed. An unquoted
# empty field is NULL and a quoted one ("") an empty string; the NUL character
# stands for NULL only so that "" is not read as NULL too.
EXPORT_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``place`` (from 1) and text (``record``) of every record of CSV files.

    A cell may span lines, so a line alone does not tell whether it begins a record: it
    does if an even number of quotes stands before it in the file. Spark reads a large file
    in blocks, and each block's number of quotes tells how the next one begins, so several
    tasks read one file. Cells that contain quotes must be quoted, as common tools do.
    Blank lines between records are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("record"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("own"))
    closed = accumulated(lines, "file", ["line"], {"quotes": F.col("own")}, F.sum, plus)
    begins = (F.col("quotes") - F.col("own")) % 2 == 0
    placed = accumulated(closed.withColumn("begins", begins), "file", ["line"],
                         {"place": F.col("begins").cast("int")}, F.sum, plus)
    alone = F.col("begins") & (F.col("own") % 2 == 0)
    pieces = placed.filter(~alone).groupBy("file", "place").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "record"))).alias("lines"))
    records = placed.filter(alone).select("file", "place", "record").union(
        pieces.select("file", "place", F.array_join("lines.record", "\n")))
    return records.withColumn("record", F.regexp_replace("record", "\r\\z", "")).filter("record != ''")


def write_csv_file(df: DataFrame, path: str, headers: list[str], order: list[str] = ()) -> None:
    """Write a table as one CSV file, in a folder of its own, that any CSV reader understands.

    The header comes first and once. Only values with a comma, a quote or a line break are
    quoted, with their quotes doubled; NULL is an empty field and all else stays as it is.
    """
    def field(c):
        text = c.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))

    head = df.sparkSession.createDataFrame([tuple(headers)], df.select(*[F.lit("").alias(h) for h in headers]).schema)
    record = [table.select(F.lit(place).alias("place"), F.concat_ws(",", *[field(table[f"`{c}`"]) for c in table.columns]).alias("value"),
                           *(order if place else [F.lit(None).alias(c) for c in order]))
              for place, table in enumerate((head, df))]
    record[0].union(record[1]).coalesce(1).sortWithinPartitions("place", *order).select("value").write.mode("overwrite").text(path)


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType,
                    aliases: dict[str, str] | None = None,
                    fixed: dict[str, str] | None = None) -> DataFrame:
    """Read CSV exports (one header row per file) into a declared schema.

    Every field is read as text, so there is no inference pass and values such
    as '007' or '1,200' arrive as typed; an unquoted empty field is NULL and a
    quoted empty field an empty string. Headers are folded (case, spacing,
    punctuation) and mapped through ``aliases`` to the schema's names; a
    schema column missing from the files is NULL, and text that does not parse
    as its column's type is NULL. ``fixed`` sets columns to one value for the
    whole read, such as the snapshot label of an export. Exports whose headers
    differ should be read one folder at a time and stacked by name.
    """
    names = spark.read.options(**EXPORT_OPTIONS).csv(path).columns
    cells = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(names))),
                       {k: v for k, v in EXPORT_OPTIONS.items() if k not in ("header", "multiLine", "encoding")})
    raw = csv_records(spark, path).filter("place > 1").select(cells.alias("cells")).select("cells.*")
    raw = normalize_headers(raw.toDF(*names), aliases)
    out = []
    for f in schema.fields:
        if fixed and f.name in fixed:
            c = F.lit(fixed[f.name])
        elif f.name in raw.columns:
            c = F.col(f.name)
        else:
            c = F.lit(None)
        out.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType))
                   .cast(f.dataType).alias(f.name))
    return raw.select(*out)
