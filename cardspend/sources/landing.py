"""The landing zone: delivered statement files and their lines.

A landing folder holds three Parquet tables:

* ``statement_files`` - one row per delivered file: path, account, closing
  date, arrival time and the file's header line;
* ``statement_lines`` - one row per data line: path, line number and the
  line as written (``raw_line``), plus its fields already split;
* ``cards`` - the issuer's card registry.

The split fields are mapped by header name, so files with reordered headers
or without the foreign-currency columns load correctly; ``raw_line`` is
re-read as CSV under the file's header to reject lines whose field count
does not match it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.sources.schema import (
    BYTE_ORDER_MARK,
    FIELD_SEPARATOR,
    HEADER_TO_FIELD,
    KNOWN_HEADERS,
    LOADABLE_STATUSES,
    RAW_FIELDS,
    STATEMENT_NAME_PREFIX,
    STATEMENT_NAME_SUFFIX,
)

# One CSV field after a separator or at the start of the line: either a
# quoted field (inner quotes doubled) or an unquoted run up to the next ';'.
# The quantifiers give nothing back, so fields of any length need no stack.
CSV_FIELD_PATTERN = r'(?<=^|;)("[^"]*+(?:""[^"]*+)*+"|[^;]*+)'


@dataclass(frozen=True)
class Landing:
    """The three landed tables of one landing folder."""

    files: DataFrame
    lines: DataFrame
    cards: DataFrame | None = None


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Open the landed tables under ``folder``."""
    folder = folder.rstrip("/")
    files = spark.read.parquet(f"{folder}/statement_files.parquet")
    lines = spark.read.parquet(f"{folder}/statement_lines.parquet")
    try:
        cards = spark.read.parquet(f"{folder}/cards.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cards = None
    return Landing(files=files, lines=lines, cards=cards)


def file_name(path: Column | str) -> Column:
    """The part of a path after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def header_names(header_text: Column | str) -> Column:
    """The header line split into names, one leading byte-order mark removed."""
    h = F.col(header_text) if isinstance(header_text, str) else header_text
    h = F.when(h.startswith(BYTE_ORDER_MARK), F.substring(h, 2, 1 << 30)).otherwise(h)
    return F.split(h, FIELD_SEPARATOR, -1)


def rejection() -> Column:
    """Why a file cannot be loaded, judged by its name and header alone; null
    for a file that can."""
    names, name = header_names("header_text"), file_name("source_file")
    good_name = name.startswith(STATEMENT_NAME_PREFIX) & name.endswith(STATEMENT_NAME_SUFFIX)
    repeated = F.size(F.array_distinct(names)) != F.size(names)
    unknown = F.exists(names, lambda n: ~n.isin(*KNOWN_HEADERS))
    return F.when(~good_name, "skipped_name").when(repeated | unknown, "bad_header")


def classify_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered file with its load status.

    ``status`` is the first that applies: ``skipped_name`` for a name that
    is not ``Fatura_*.csv``; ``bad_header`` for a repeated or unknown header
    name; ``empty`` for a file without lines; else ``ok``. ``lines`` counts
    distinct line numbers; ``repeats`` tells whether one landed more than once;
    ``missing_columns`` lists known headers absent from the file (null when the
    file is rejected). All file columns are kept for later steps.
    """
    numbers = F.count_distinct("line_no")
    counts = lines.groupBy("source_file").agg(numbers.alias("lines"), (F.count(F.lit(1)) > numbers).alias("repeats"))
    names = header_names("header_text")
    line_count = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = F.coalesce(rejection(), F.when(line_count == 0, "empty"), F.lit("ok"))
    known = F.array(*[F.lit(h) for h in KNOWN_HEADERS])
    missing = F.filter(known, lambda h: ~F.array_contains(names, h))
    return (
        files.join(counts, "source_file", "left")
        .withColumn("lines", line_count)
        .withColumn("status", status)
        .withColumn("missing_columns", F.when(F.col("status").isin(*LOADABLE_STATUSES), missing))
    )


def validate_statement_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Load status of every delivered file (see ``classify_files``)."""
    return classify_files(files, lines).select(
        "source_file", "account_id", "status", "lines", "missing_columns"
    )


def split_csv_fields(raw_line: Column | str) -> Column:
    """A ';'-separated CSV line as an array of field values.

    Quoted fields lose their quotes and doubled inner quotes become one;
    values are not trimmed; empty fields become null.
    """
    r = F.col(raw_line) if isinstance(raw_line, str) else raw_line
    tokens = F.regexp_extract_all(r, F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(F.substring(t, 2, F.length(t) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(t), F.lit(""))

    return F.transform(tokens, unquote)


def csv_field_count(raw_line: Column | str) -> Column:
    """Number of CSV fields in a line.

    A line without quotes has one more field than separators, counted
    without a regular expression; only quoted lines are tokenised.
    """
    r = F.col(raw_line) if isinstance(raw_line, str) else raw_line
    return F.when(F.instr(r, '"') == 0, separated_count(r)).otherwise(F.size(split_csv_fields(r)))


def separated_count(text: Column | str) -> Column:
    """Number of parts that the separators of a text make, quotes not heeded,
    as in a header line."""
    t = F.col(text) if isinstance(text, str) else text
    return F.length(t) - F.length(F.replace(t, F.lit(FIELD_SEPARATOR), F.lit(""))) + 1


def fields_by_header(fields: Column, names: Column) -> list[Column]:
    """The nine named fields picked from ``fields`` by the header ``names``.

    A header without a field name gives null for that column.
    """
    out = []
    for header, column in HEADER_TO_FIELD:
        position = F.array_position(names, header)
        out.append(F.when(position > 0, F.get(fields, (position - 1).cast("int"))).alias(column))
    return out


def kept_lines(
    landing: Landing,
    classified: DataFrame | None = None,
    on_bad_lines: str = "drop",
) -> DataFrame:
    """Lines of loadable files, each (source_file, line_no) once, with the
    nine named fields as delivered and ``copies``, how often it landed.

    Copies of one (source_file, line_no) are identical, so any copy stands
    for all; identical lines under different numbers all stay. A line whose
    ``raw_line`` holds a different number of CSV fields than its file's
    header is rejected. The file's account, closing date and arrival time
    travel with each line. ``classified`` is an already computed
    ``classify_files`` result.

    ``on_bad_lines="fail"`` raises ``ValueError`` instead of dropping lines
    whose field count differs from their header (this runs one counting
    job).
    """
    if on_bad_lines not in ("drop", "fail"):
        raise ValueError("on_bad_lines must be 'drop' or 'fail'")
    if classified is None:
        classified = classify_files(landing.files, landing.lines)
    files = classified.where(F.col("status").isin(*LOADABLE_STATUSES)).select(
        "source_file",
        "account_id",
        "closing_date",
        "received_at",
        F.size(header_names("header_text")).alias("_header_fields"),
    )
    # The field count is a property of the line, so it is taken first and the
    # raw text never travels. Only files of which a line landed more than once
    # are searched for copies; the lines of all others stay where they are. The
    # key of that search includes line_no, so one large file still spreads over
    # many tasks. Copies are numbered and the last one stays.
    keys = ["source_file", "line_no", *RAW_FIELDS, "_fields"]
    copies = Window.partitionBy(*keys).orderBy("line_no")
    landed = landing.lines.withColumn("_fields", csv_field_count("raw_line")).select(*keys)
    repeated = classified.where("repeats").select("source_file")
    once = landed.join(repeated, "source_file", "left_anti").withColumn("copies", F.lit(1).cast("bigint"))
    again = landed.join(repeated, "source_file", "left_semi")
    again = again.withColumns({"copies": F.row_number().over(copies).cast("bigint"), "_next": F.lead(F.lit(1)).over(copies)})
    lines = once.unionByName(again.where(F.col("_next").isNull()).drop("_next"))
    joined = lines.join(files, "source_file")
    if on_bad_lines == "fail":
        bad = joined.where(F.col("_fields") != F.col("_header_fields")).select("source_file", "line_no")
        first = bad.limit(1).collect()
        if first:
            raise ValueError(
                f"line {first[0].line_no} of {first[0].source_file} has a field count different from its header"
            )
    checked = joined.where(F.col("_fields") == F.col("_header_fields"))
    return checked.select("source_file", "line_no", *RAW_FIELDS, "account_id", "closing_date", "received_at", "copies")


def missing_as_null(lines: DataFrame, na_values: tuple[str, ...] = ()) -> DataFrame:
    """``lines`` with empty fields as null, as the cleaning reads them.

    Texts such as ``NA`` may be real values; ``na_values`` names those that
    are to be read as missing too.
    """
    missing = ("", *na_values)
    return lines.withColumns({f: F.when(~F.col(f).isin(*missing), F.col(f)) for f in RAW_FIELDS})


def parse_raw_lines(lines: DataFrame, header_text: str = "header_text") -> DataFrame:
    """Split ``raw_line`` into the nine named fields under each line's header.

    For lines that arrive as text only (see ``cardspend.sources.csv_files``):
    the header decides which field is which and a column the header lacks
    is null. Lines whose field count differs from the header's are kept
    with ``raw_line``, so that ``kept_lines`` rejects them, or fails.
    """
    parsed = lines.withColumn("_fields", split_csv_fields("raw_line")).withColumn(
        "_names", header_names(header_text)
    )
    keep = [c for c in lines.columns if c not in RAW_FIELDS and c != header_text]
    return parsed.select(*keep, *fields_by_header(F.col("_fields"), F.col("_names")))


def scan_statements(landing: Landing) -> DataFrame:
    """The nine named fields of every line, read from its text alone.

    The header of a line's file says which field is which; a column that the
    header lacks and an empty field are null. Lines with another number of
    fields than their header are rejected. Raises ``FileNotFoundError`` when
    no delivered file is named like a statement.
    """
    require_statement_files(landing.files)
    headers = landing.files.where(rejection().isNull()).select("source_file", header_names("header_text").alias("_names"))
    lines = landing.lines.select("source_file", "line_no", "raw_line").distinct().join(headers, "source_file")
    split = lines.withColumn("_fields", split_csv_fields("raw_line")).where(F.size("_fields") == F.size("_names"))
    return split.select("source_file", "line_no", *fields_by_header(F.col("_fields"), F.col("_names")))


def require_statement_files(files: DataFrame) -> None:
    """Fail when no delivered file name matches the statement pattern."""
    name = file_name("source_file")
    matching = files.where(name.startswith(STATEMENT_NAME_PREFIX) & name.endswith(STATEMENT_NAME_SUFFIX))
    if matching.limit(1).count() == 0:
        raise FileNotFoundError(
            f"no statement file named {STATEMENT_NAME_PREFIX}*{STATEMENT_NAME_SUFFIX} was delivered"
        )
