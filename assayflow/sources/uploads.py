"""Raw upload files in the lab's comma-plus-tab dialect, one row per text line.

Input rows are ``upload_id, file_name, line_no, line``.  A file's kind is the part of
its last path segment before the final underscore (``users``, ``compounds`` or
``user_experiments``).  The dialect, line by line in ``line_no`` order:

* one trailing carriage return is removed; lines empty or only blanks are skipped;
* the first remaining line is the header: fields split on tab, commas and blanks
  deleted, compared without case; it must name exactly the kind's columns;
* every later non-blank line is a record: split on tab, exactly as many fields as the
  header, every comma and tab deleted from each field; id fields must be ASCII digits.

Each line ends in exactly one place: a parsed record, skipped (blank or header), or the
quarantine with the first rule it breaks.  The header is found with one aggregate per
file (minimum line number among non-blank lines) joined back on upload_id, so a very
large file is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns each file kind must carry, as named in the lab's export format.
KIND_COLUMNS = {
    "users": ["user_id", "name", "email", "signup_date"],
    "compounds": ["compound_id", "compound_name", "compound_structure"],
    "user_experiments": ["experiment_id", "user_id", "experiment_compound_ids", "experiment_run_time"],
}
ID_COLUMNS = {
    "users": ["user_id"],
    "compounds": ["compound_id"],
    "user_experiments": ["experiment_id", "user_id"],
}
NULL_TOKEN = "NA"
REASONS = ["bad_kind", "bad_header", "field_count", "bad_id", "bad_number"]

STATUS_BLANK, STATUS_HEADER, STATUS_RECORD, STATUS_REJECTED = "blank", "header", "record", "rejected"


def file_kind(file_name: Column) -> Column:
    segment = F.regexp_extract(file_name, r"([^/]*)\z", 1)
    return F.regexp_extract(segment, r"^(.*)_", 1)


def line_text(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(text: Column) -> Column:
    return F.trim(text) == F.lit("")


def _clean_field(c: Column) -> Column:
    return F.translate(c, ",\t", "")


def headers(lines: DataFrame) -> DataFrame:
    """``upload_id, header_line_no, header_text``: first non-blank line of each file."""
    text = line_text(F.col("line"))
    first = F.min(F.struct(F.col("line_no"), text.alias("text")))
    return (lines.where(~is_blank(text))
            .groupBy("upload_id").agg(first.alias("_h"))
            .select("upload_id", F.col("_h.line_no").alias("header_line_no"),
                    F.col("_h.text").alias("header_text")))


def header_names(lines: DataFrame) -> DataFrame:
    """``upload_id, position, column_name``: header fields with delimiters deleted and
    surrounding blanks trimmed, case kept."""
    return (headers(lines)
            .select("upload_id", F.posexplode(F.split("header_text", "\t", -1)).alias("_p", "_name"))
            .select("upload_id", (F.col("_p") + 1).cast("int").alias("position"),
                    F.trim(_clean_field(F.col("_name"))).alias("column_name")))


def _expected_sorted(kind: Column) -> Column:
    branches = None
    for k, cols in KIND_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c in sorted(cols)])
        branches = F.when(kind == k, arr) if branches is None else branches.when(kind == k, arr)
    return branches


def classify(lines: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Every line with its kind, status (blank/header/record/rejected), reject reason and
    the header-mapped raw field values of good records (as ``f_<column>`` text).

    ``kinds`` restricts the work to files of those kinds (filtered before any shuffle).
    """
    src = lines.select("upload_id", "file_name", "line_no", "line",
                       file_kind(F.col("file_name")).alias("kind"))
    if kinds is not None:
        src = src.where(F.col("kind").isin(kinds))
    hdr = headers(src)
    names = F.transform(F.split("header_text", "\t", -1),
                        lambda n: F.lower(F.translate(n, ", \t", "")))
    hdr = hdr.select("upload_id", "header_line_no", names.alias("hnames"))
    # Commas are not separators, so deleting them from the whole line before splitting on
    # tab gives the same fields as cleaning each field; the split is computed once here.
    text = line_text(F.col("line"))
    lines_split = src.select(
        "upload_id", "file_name", "line_no", "line", "kind",
        is_blank(text).alias("_blank"),
        F.split(F.translate(text, ",", ""), "\t", -1).alias("_fields"))
    joined = lines_split.join(hdr, "upload_id", "left")

    fields = F.col("_fields")
    known_kind = F.col("kind").isin(list(KIND_COLUMNS))
    header_ok = F.array_sort(F.col("hnames")) == _expected_sorted(F.col("kind"))
    count_ok = F.size(fields) == F.size("hnames")

    def field(name: str) -> Column:
        idx = F.array_position(F.col("hnames"), name).cast("int")
        return F.when(idx > 0, F.try_element_at(fields, F.greatest(idx, F.lit(1))))

    def digits(c: Column) -> Column:
        return c.rlike(r"^[0-9]+\z") & c.try_cast("bigint").isNotNull()

    ids_ok = None
    for k, cols in ID_COLUMNS.items():
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.coalesce(digits(field(c)), F.lit(False))
        ids_ok = F.when(F.col("kind") == k, cond) if ids_ok is None else ids_ok.when(F.col("kind") == k, cond)

    run_time = field("experiment_run_time")
    run_null = run_time.isNull() | run_time.isin(NULL_TOKEN, "")
    number_ok = ((F.col("kind") != "user_experiments") | run_null
                 | (run_time.rlike(r"^-?[0-9]+\z") & run_time.try_cast("bigint").isNotNull()))

    blank = F.col("_blank")
    is_header = F.col("line_no") == F.col("header_line_no")
    reason = (F.when(~known_kind, F.lit("bad_kind"))
              .when(~header_ok, F.lit("bad_header"))
              .when(~count_ok, F.lit("field_count"))
              .when(~ids_ok, F.lit("bad_id"))
              .when(~number_ok, F.lit("bad_number")))
    status = (F.when(blank, F.lit(STATUS_BLANK))
              .when(is_header, F.lit(STATUS_HEADER))
              .when(reason.isNull(), F.lit(STATUS_RECORD))
              .otherwise(F.lit(STATUS_REJECTED)))
    all_cols = sorted({c for cols in KIND_COLUMNS.values() for c in cols})
    last_name = F.element_at(F.col("hnames"), -1)
    return joined.select(
        "upload_id", "file_name", "line_no", "line", "kind", status.alias("status"),
        F.when(~blank & ~is_header, reason).alias("reason"),
        last_name.alias("_last"),
        *[field(c).alias(f"f_{c}") for c in all_cols])


def _null_like(c: Column) -> Column:
    return F.when(~c.isin(NULL_TOKEN, ""), c)


def parsed_records(classified: DataFrame, kind: str) -> DataFrame:
    """Typed good records of one kind, keyed by ``upload_id, line_no``."""
    rec = classified.where((F.col("kind") == kind) & (F.col("status") == STATUS_RECORD))
    key = [F.col("upload_id"), F.col("line_no")]
    if kind == "users":
        def text_col(c: str) -> Column:
            v = F.col(f"f_{c}")
            return F.when(F.col("_last") == c, _null_like(v)).otherwise(v).alias(c)
        return rec.select(*key, F.col("f_user_id").cast("bigint").alias("user_id"),
                          text_col("name"), text_col("email"), text_col("signup_date"))
    if kind == "compounds":
        return rec.select(*key, F.col("f_compound_id").cast("bigint").alias("compound_id"),
                          F.col("f_compound_name").alias("compound_name"),
                          _null_like(F.col("f_compound_structure")).alias("compound_structure"))
    if kind == "user_experiments":
        return rec.select(*key, F.col("f_experiment_id").cast("bigint").alias("experiment_id"),
                          F.col("f_user_id").cast("bigint").alias("user_id"),
                          F.col("f_experiment_compound_ids").alias("experiment_compound_ids"),
                          _null_like(F.col("f_experiment_run_time")).cast("bigint").alias("experiment_run_time"))
    raise ValueError(f"unknown file kind {kind!r}")


def quarantine(classified: DataFrame) -> DataFrame:
    """``upload_id, line_no, file_name, reason, line`` for every rejected record line."""
    return (classified.where(F.col("status") == STATUS_REJECTED)
            .select("upload_id", "line_no", "file_name", "reason", "line"))


def ingest_summary(classified: DataFrame) -> DataFrame:
    """Per file kind: files, good records, rejected lines, skipped blank and header lines."""
    return (classified.groupBy(F.col("kind").alias("file_kind"))
            .agg(F.count_distinct("upload_id").alias("files"),
                 F.count_if(F.col("status") == STATUS_RECORD).alias("records"),
                 F.count_if(F.col("status") == STATUS_REJECTED).alias("rejected"),
                 F.count_if(F.col("status").isin(STATUS_BLANK, STATUS_HEADER)).alias("skipped")))


def file_report(classified: DataFrame) -> DataFrame:
    """Per upload file: kind, line counts by outcome, rejects by reason and its header.

    One aggregate per upload_id over the classified lines (partial aggregation keeps a
    very large file from meeting on one task row by row).
    """
    reasons = [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS]
    return (classified.groupBy("upload_id", "file_name", "kind")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("status") == STATUS_RECORD).alias("records"),
                 F.count_if(F.col("status") == STATUS_REJECTED).alias("rejected"),
                 F.count_if(F.col("status") == STATUS_BLANK).alias("blank_lines"),
                 *reasons,
                 F.max(F.when(F.col("status") == STATUS_HEADER, F.col("line_no"))).alias("header_line_no")))
