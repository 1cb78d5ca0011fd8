"""CSV drop files held as a table of lines ``(file_path, line_no, line)``.

Line 1 of each file is its header. Every function here works on that lines table with
Spark built-ins only: one regular expression splits a line into fields (a double-quoted
field may hold commas, and two double quotes inside it stand for one), and values bind
to columns through the normalised header names of their own file, so files whose
headers differ in order, case or extra columns line up by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tostador.functions.text import normalize_name

# One CSV field per match, each after its leading comma: a closed quoted field, a quoted
# field left open to the end of the line, or plain text up to the next comma. The line is
# matched with one comma put in front, so every match consumes a comma and empty fields
# are never skipped. Possessive loops keep long lines cheap.
CSV_FIELD = r',("(?:[^"]++|"")*+"|"(?:[^"]++|"")*+$|[^,]*)'

STANDARD_HEADER = (
    "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
)

FILE, LINE_NO, LINE = "file_path", "line_no", "line"


def split_fields(line: Column) -> Column:
    """Raw field tokens of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def _unquote(token: Column) -> Column:
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = token.substr(F.lit(2), F.length(token) - 2)
    return (
        F.when(token == "", F.lit(None).cast("string"))
        .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def field_values(line: Column) -> Column:
    """Field values of a CSV line: empty fields are NULL, quoted fields unquoted, text kept exactly."""
    return F.transform(split_fields(line), _unquote)


def headers(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """One row per file: ``file_path``, ``header`` text, ``raw_names``, ``names`` (normalised)."""
    head = lines.where(F.col(LINE_NO) == header_line).select(
        F.col(FILE), F.col(LINE).alias("header"), F.split(F.col(LINE), ",").alias("raw_names")
    )
    return head.withColumn("names", F.transform("raw_names", normalize_name))


def header_name_map(lines: DataFrame) -> DataFrame:
    """One row per distinct raw header name with its normalised name."""
    names = headers(lines).select(F.explode("raw_names").alias("raw_name")).distinct()
    return names.select("raw_name", normalize_name("raw_name").alias("normalized_name"))


def check_header_collisions(lines: DataFrame) -> None:
    """Raise when two different header names of one file normalise to the same column name."""
    per_name = (
        headers(lines)
        .select(FILE, F.explode("raw_names").alias("raw_name"))
        .withColumn("normalized_name", normalize_name("raw_name"))
        .groupBy(FILE, "normalized_name")
        .agg(F.sort_array(F.collect_set("raw_name")).alias("raw_names"))
        .where(F.size("raw_names") > 1)
    )
    clash = per_name.limit(1).collect()
    if clash:
        row = clash[0]
        raise ValueError(
            f"header names {' and '.join(repr(n) for n in row['raw_names'])} in {row[FILE]} "
            f"both normalise to {row['normalized_name']!r}"
        )


def data_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Non-empty lines after the header, with their parsed ``values`` and ``n_fields``."""
    body = lines.where((F.col(LINE_NO) != header_line) & (F.col(LINE) != ""))
    return body.select(
        FILE, LINE_NO, LINE, F.transform(split_fields(F.col(LINE)), _unquote).alias("values")
    ).withColumn("n_fields", F.size("values"))


def column_names(lines: DataFrame, preferred: Sequence[str] = ()) -> list[str]:
    """Union of the normalised header names of all files.

    Names listed in ``preferred`` come first in that order; the others follow by their
    smallest column position in any header. Only header rows are read.
    """
    pos = headers(lines).select(F.posexplode("names").alias("pos", "name"))
    rows = pos.groupBy("name").agg(F.min("pos").alias("pos")).orderBy("pos", "name").collect()
    found = [r["name"] for r in rows]
    first = [n for n in preferred if n in found]
    return first + [n for n in found if n not in first]


def bind_by_name(
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    corrupt_column: str | None = "_corrupt_record",
    lineage_column: str | None = "file_name",
    header_line: int = 1,
) -> DataFrame:
    """Rows of all files with values bound to columns by their own file's header names.

    Missing trailing fields are NULL and surplus fields dropped. A line whose field count
    differs from its header's keeps its whole text in ``corrupt_column``. Columns absent
    from a file are NULL in its rows. ``columns`` defaults to the union of all header names.
    """
    if columns is None:
        columns = column_names(lines)
    head = headers(lines, header_line).select(FILE, "names")
    body = data_lines(lines, header_line).join(head, FILE)
    out = []
    for name in columns:
        pos = F.array_position("names", name).cast("int")
        out.append(F.when(pos > 0, F.try_element_at("values", pos)).alias(name))
    if corrupt_column:
        malformed = F.col("n_fields") != F.size("names")
        out.append(F.when(malformed, F.col(LINE)).alias(corrupt_column))
    if lineage_column:
        out.append(F.col(FILE).alias(lineage_column))
    return body.select(*out)


def scan_standard(lines: DataFrame, header: str = STANDARD_HEADER) -> DataFrame:
    """Rows of the files whose header is exactly ``header``, bound by position, as raw text."""
    head = headers(lines).where(F.col("header") == header).select(FILE, "names")
    body = data_lines(lines).join(head, FILE)
    names = [n.strip() for n in header.split(",")]
    normalised = [_py_normalize(n) for n in names]
    return body.select(
        *[F.try_element_at("values", F.lit(i + 1)).alias(n) for i, n in enumerate(normalised)]
    )


def _py_normalize(name: str) -> str:
    snake = re.sub(r"[^a-z0-9]+", "_", name.strip().lower())
    return snake.strip("_")


def corrupt_records(lines: DataFrame) -> DataFrame:
    """Malformed data lines (field count differs from the header's) with their file and raw text."""
    bound = bind_by_name(lines, columns=[], corrupt_column="_corrupt_record", lineage_column="file_name")
    return bound.where(F.col("_corrupt_record").isNotNull()).select("file_name", "_corrupt_record")


def file_stats(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Per file: header text and field count, data lines, malformed lines and empty lines.

    Computed as two aggregations (per file and field count, then per file) so the lines
    are never joined to their headers.
    """
    is_header = F.col(LINE_NO) == header_line
    is_empty = ~is_header & (F.col(LINE) == "")
    n = F.when(~is_header & ~is_empty, F.size(split_fields(F.col(LINE))))
    by_count = lines.groupBy(FILE, n.alias("n_fields")).agg(
        F.max(F.when(is_header, F.col(LINE))).alias("header"),
        F.count_if(~is_header & ~is_empty).alias("lines"),
        F.count_if(is_empty).alias("empty"),
    )
    per_file = by_count.groupBy(FILE).agg(
        F.max("header").alias("header"),
        F.sum("lines").alias("data_rows"),
        F.sum("empty").alias("empty_lines"),
        F.collect_list(F.struct("n_fields", "lines")).alias("counts"),
    )
    header_fields = F.size(F.split("header", ","))
    well_formed = F.aggregate(
        "counts",
        F.lit(0).cast("bigint"),
        lambda acc, c: acc + F.when(c["n_fields"] == header_fields, c["lines"]).otherwise(0),
    )
    return per_file.select(
        FILE,
        "header",
        header_fields.cast("int").alias("header_fields"),
        F.col("data_rows").cast("bigint").alias("data_rows"),
        (F.col("data_rows") - well_formed).cast("bigint").alias("malformed_rows"),
        F.col("empty_lines").cast("bigint").alias("empty_lines"),
    )


INT_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def type_misfits(v: Column) -> list[Column]:
    """Aggregates over a column's texts: how many there are, and how many do not fit each type."""
    present = v.isNotNull()
    is_date = v.rlike(ISO_DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    return [
        F.count_if(present).alias("n"),
        F.count_if(present & ~(v.rlike(INT_TEXT) & v.try_cast("int").isNotNull())).alias("not_int"),
        F.count_if(present & ~(v.rlike(INT_TEXT) & v.try_cast("bigint").isNotNull())).alias("not_bigint"),
        F.count_if(present & ~v.rlike(NUMBER_TEXT)).alias("not_double"),
        F.count_if(present & ~is_date).alias("not_date"),
    ]


def type_of_column(prefix: str = "") -> Column:
    """Narrowest type by the counts of ``type_misfits``: int, bigint, double, date, else string."""
    return (
        F.when(F.col(f"{prefix}n") == 0, "string")
        .when(F.col(f"{prefix}not_int") == 0, "int")
        .when(F.col(f"{prefix}not_bigint") == 0, "bigint")
        .when(F.col(f"{prefix}not_double") == 0, "double")
        .when(F.col(f"{prefix}not_date") == 0, "date")
        .otherwise("string")
    )


def infer_types(lines: DataFrame, header_filter: Column | None = None) -> DataFrame:
    """Narrowest type per header column that all its non-NULL fields fit.

    int, then bigint, then double, then date (yyyy-mm-dd), else string; a column with no
    non-NULL field is string. Fields bind to header columns by position.
    """
    head = headers(lines)
    if header_filter is not None:
        head = head.where(header_filter)
    body = data_lines(lines).join(head.select(FILE, "names"), FILE)
    cells = body.select(
        F.posexplode("names").alias("pos", "column_name"), "values"
    ).select("column_name", F.try_element_at("values", F.col("pos") + 1).alias("v"))
    stats = cells.groupBy("column_name").agg(*type_misfits(F.col("v")))
    return stats.select("column_name", type_of_column().alias("data_type"))
