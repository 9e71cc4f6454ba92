"""Files covered by others, against a comparison of all pairs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assayflow.operators.resent import covered_files
from assayflow.plans import ingest
from assayflow.sources.tables import UPLOAD_LINES, LabTables


def plain_cover(files):
    """{upload_id: (records, covered_by)} from {upload_id: set of records}."""
    found = {}
    for a, mine in files.items():
        over = [(-len(other), b) for b, other in files.items() if b != a and mine <= other and (len(other) > len(mine) or b < a)]
        if mine and over:
            found[a] = (len(mine), min(over)[1])
    return found


def test_small_files(spark):
    contents = {1: "abc", 2: "ab", 3: "abc", 4: "cb", 5: "d", 6: "", 7: "abcd", 8: "d", 9: "ae", 10: "dd", 11: "", 12: "e"}
    lines = [(u, f"compounds_{u}.csv", 1, "compound_id,\tcompound_name,\tcompound_structure") for u in contents]
    lines += [(u, f"compounds_{u}.csv", n, f"{ord(c)},\t{c},\tNA\r") for u, text in contents.items() for n, c in enumerate(text, 2)]
    lines += [(20, "users_20.csv", 1, "user_id,\tname,\temail,\tsignup_date"), (20, "users_20.csv", 2, "97,\ta,\t,\tNA")]
    got = {r.upload_id: (r.records, r.covered_by) for r in covered_files(spark.createDataFrame(lines, UPLOAD_LINES)).collect()}
    assert got == plain_cover({u: set(text) for u, text in contents.items()}) and got[8] == (1, 7)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_uploads_and_parts_of_them(spark, data_root, scale):
    lines = LabTables(spark, f"{data_root}/{scale}").upload_lines
    part = lines.where("upload_id % 3 = 0 AND line_no < 9").withColumn("upload_id", F.col("upload_id") + 1_000_000_000)
    lines = lines.unionByName(part)
    files = defaultdict(set)
    classified = ingest.uploads.classify(lines)
    for kind in ingest.uploads.KIND_COLUMNS:
        for upload, _, *values in ingest.uploads.parsed_records(classified, kind).collect():
            files[upload].add((kind, *values))
    got = {r.upload_id: (r.records, r.covered_by) for r in covered_files(lines).collect()}
    assert got == plain_cover(files) and got
