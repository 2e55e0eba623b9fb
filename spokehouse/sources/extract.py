"""Extract deliveries: CSV lines of the six source files, parsed by position.

A delivery folder holds six comma-separated files with a header line.  The
loader reads them as lines ``(file_name, line_no, line)`` and parses each
line on its own, so parsing is a narrow map that scales with the number of
executors and never shuffles.

Rules, the same for every file:

- line 1 of a file is its header and is skipped, as are blank lines;
- one trailing carriage return is removed;
- a line splits on every comma, with no quoting, so quotes are data;
- an empty field is NULL, other text is kept exactly;
- a line is well-formed when it has the declared number of fields, integer
  fields hold an optional ``-`` and digits within the type's range, dates are
  real ``yyyy-MM-dd`` dates and timestamps ``yyyy-MM-dd`` or
  ``yyyy-MM-dd HH:mm:ss``.  Other lines are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.schemas import BRONZE_DDL, EXTRACT_FILES, columns_of

LINE_COLUMNS = ["file_name", "line_no", "line"]
REASON = "reason"
# \z, unlike $, does not match before a final line end
_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def table_for_file(file_name: Column) -> Column:
    """The raw table a file feeds, from the end of its path; NULL for other files."""
    expr = None
    for table, suffix in EXTRACT_FILES.items():
        cond = file_name.endswith(suffix)
        expr = F.when(cond, table) if expr is None else expr.when(cond, table)
    return expr


def _field_value(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is-valid) of one non-empty field."""
    if kind in ("int", "bigint"):
        value = text.try_cast(kind)
        return value, text.rlike(_INTEGER) & value.isNotNull()
    if kind == "date":
        value = F.try_to_date(text, "yyyy-MM-dd")
        return value, text.rlike(_DATE) & value.isNotNull()
    if kind == "timestamp_ntz":
        has_time = F.length(text) > 10

        def part(start: int, length: int) -> Column:
            return F.substring(text, start, length).try_cast("int")

        value = F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2),
            F.when(has_time, part(12, 2)).otherwise(0),
            F.when(has_time, part(15, 2)).otherwise(0),
            F.when(has_time, part(18, 2)).otherwise(0).cast("decimal(8,6)"),
        )
        seconds_ok = ~has_time | (part(18, 2) < 60)
        return value, text.rlike(_TIMESTAMP) & value.isNotNull() & seconds_ok
    return text, F.lit(True)


def _split_lines(lines: DataFrame) -> DataFrame:
    """The lines without headers and blank ones, and their fields."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    # exploding an array of one keeps later filters from splitting the line again for each field that they read
    return lines.where((F.col("line_no") != 1) & ~F.col("line").isin("", "\r")) \
        .select(*LINE_COLUMNS, F.explode(F.array(F.split(text, ",", -1))).alias("_fields"))


def _typed(table: str) -> tuple[list[Column], Column]:
    """The values of a table's columns and the reason to reject the line, NULL if there is none."""
    columns = columns_of(BRONZE_DDL[table])
    count_ok = F.size("_fields") == len(columns)
    reasons = [F.when(~count_ok, F.concat(F.lit(f"wrong field count (expected {len(columns)}, got "),
                                          F.size("_fields").cast("string"), F.lit(")")))]
    values = []
    for i, (name, kind) in enumerate(columns):
        field = F.get(F.col("_fields"), i)
        value, valid = _field_value(field, kind)
        values.append(F.when(field != "", value).alias(name))
        if kind != "string":
            reasons.append(F.when(count_ok & (field != "") & ~valid, F.lit(f"bad {kind} in {name}")))
    return values, F.coalesce(*reasons)


def _of_its_table(expressions: dict[str, Column]) -> Column:
    """For each line the expression of the table that its file feeds."""
    return F.coalesce(*[F.when(F.col("file_name").endswith(EXTRACT_FILES[t]), e) for t, e in expressions.items()])


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse the lines of one table's extract files.

    Returns ``file_name, line_no, line``, the declared columns and ``reason``
    (NULL for a well-formed line).  Header and blank lines are dropped.
    """
    values, reason = _typed(table)
    return _split_lines(lines.where(F.col("file_name").endswith(EXTRACT_FILES[table]))) \
        .select(*LINE_COLUMNS, *values, reason.alias(REASON))


def bronze_from_lines(lines: DataFrame, table: str) -> DataFrame:
    """Rows of the well-formed lines, with the table's declared columns."""
    names = [name for name, _ in columns_of(BRONZE_DDL[table])]
    return parse_lines(lines, table).where(F.col(REASON).isNull()).select(*names)


def rejects_from_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of all six tables with their reason, in one pass."""
    reason = _of_its_table({table: _typed(table)[1] for table in EXTRACT_FILES})
    return _split_lines(lines).select(*LINE_COLUMNS, reason.alias(REASON)).where(F.col(REASON).isNotNull())


def comparable_rows(lines: DataFrame) -> DataFrame:
    """The well-formed lines of all six tables as ``file_name, table_name, row``, in one pass.

    ``row`` holds the typed values as JSON, so rows of a table are equal exactly when all their columns are.
    """
    typed = {table: _typed(table) for table in EXTRACT_FILES}
    return _split_lines(lines).select(
        "file_name", table_for_file(F.col("file_name")).alias("table_name"),
        F.explode(F.array(_of_its_table(
            {t: F.when(reason.isNull(), F.to_json(F.struct(*values))) for t, (values, reason) in typed.items()})))
        .alias("row")).where(F.col("row").isNotNull())


def read_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered CSV files as ``(file_name, line_no, line)``.

    Lines are split on ``\\n`` only, so a carriage return stays in the line
    for the parser to remove.  Line numbers are exact and computed in
    parallel: Spark reads a file in splits, and a line's number is its place in
    the split plus the lines of the splits before it.  Only the sizes of the splits
    move between tasks.
    """
    raw = spark.read.option("lineSep", "\n").text(paths) \
        .select(F.col("value").alias("line"),
                F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_pos"))
    sizes = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("file_name").alias("_file"), F.col("_block").alias("_start"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # Spark may cut files differently if executors come or go between the two passes
    number = F.coalesce(F.col("_offset") + F.col("_pos"), F.raise_error(F.lit("files were split anew; read them again")))
    return raw.join(F.broadcast(offsets), (F.col("file_name") == F.col("_file")) & (F.col("_block") == F.col("_start")),
                    "left").select("file_name", number.cast("bigint").alias("line_no"), "line")
