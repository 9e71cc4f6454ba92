"""Column types found from values, against a reading of one file after the other."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assayflow.plans.ingest import new_namespace
from assayflow.sources.tables import UPLOAD_LINES, LabTables
from assayflow.sources.unknown import file_records, load_unknown_files


def fits(kind, value):
    if kind == "BIGINT":
        return bool(re.fullmatch(r"-?(0|[1-9][0-9]*)", value)) and -2 ** 63 <= int(value) < 2 ** 63
    if kind == "DOUBLE":
        return fits("BIGINT", value) or bool(re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value) and re.search("[.eE]", value))
    return kind == "STRING" or value.lower() in ("true", "false")


def plain_types(lines):
    files, types, rejected = defaultdict(list), set(), 0
    for upload, _, _, line in sorted(lines, key=lambda r: (r[0], r[2])):
        line = line.removesuffix("\r")
        if line.strip(" "):
            files[upload].append(line.replace(",", "").split("\t"))
    for upload, (header, *records) in files.items():
        whole = [r for r in records if len(r) == len(header)]
        rejected += len(records) - len(whole)
        for at, name in enumerate(header):
            values = [r[at] for r in whole if r[at] not in ("", "NA")]
            kind = next(k for k in ("BIGINT", "DOUBLE", "BOOLEAN", "STRING") if all(fits(k, v) for v in values)) if values else "STRING"
            types.add((upload, at + 1, name.strip(" "), kind, len(values)))
    return types, rejected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_types_of_all_uploads(spark, data_root, scale):
    lines, stored = LabTables(spark, f"{data_root}/{scale}").upload_lines, new_namespace(spark, "typed")
    want, rejected = plain_types([tuple(r) for r in lines.collect()])
    assert {tuple(r) for r in load_unknown_files(lines.orderBy("line"), stored).collect()} == want
    assert spark.table(f"{stored}.unknown_quarantine").count() == rejected


# Made-up file with one column for each kind of value.
FILE = ["", "n,\tsum,\t flag \ttext\tcode\tbig\tn\tnone\t", "1\t1\tTRUE\ta,b\t02\t1\t7\t\tx\r", "-0\t2.5e-3\tfalse\t1\t3\t99999999999999999999\tNA\tNA\t",
        "9223372036854775807\tNA\t\tx\ty\t2\t1.\t\t", "too\tfew", "   "]


def test_a_file_comes_back_typed(spark):
    lines = spark.createDataFrame([(4, "export.tsv", n, line) for n, line in enumerate(FILE, 1)], UPLOAD_LINES)
    stored = new_namespace(spark, "one")
    load_unknown_files(lines, stored)
    table = file_records(spark, stored, 4)
    assert table.dtypes == [("line_no", "int"), ("n", "bigint"), ("sum", "double"), ("flag", "boolean"), ("text", "string"), ("code", "string"),
                            ("big", "string"), ("n_7", "string"), ("none", "string"), ("_9", "string")]
    assert [tuple(r) for r in table.orderBy("line_no").collect()] == [
        (3, 1, 1.0, True, "ab", "02", "1", "7", None, "x"), (4, 0, 0.0025, False, "1", "3", "9" * 20, None, None, None),
        (5, 2 ** 63 - 1, None, None, "x", "y", "2", "1.", None, None)]
    assert [r.line_no for r in spark.table(f"{stored}.unknown_quarantine").collect()] == [6]
    assert load_unknown_files(lines.where(F.col("line_no") == 1), stored).isEmpty()
