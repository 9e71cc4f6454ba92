"""A small lab, written as lab files, through the whole job."""

import json
import os
import tempfile

import pytest

from assayflow.operators.picks import LEGACY, MOST_FREQUENT
from assayflow.plans.ingest import run_etl

# All records are made up.  The dialect: comma and tab between fields, a users file that starts
# with a blank line, no final newline.  Researcher 1 shows how the two pick rules differ.
USERS = """
user_id,\tname,\temail,\tsignup_date
1,\tAlice,\talice@example.com,\t2023-01-01
42,\tVesna Orlic,\tvesna@example.org,\t2022-11-30
7,\tTomasz,\ttomasz@example.org,\t2024-02-29"""
COMPOUNDS = """compound_id,\tcompound_name,\tcompound_structure
1,\tCompound A,\tC20H25N3O
2,\tSalve,\tC9H8O4
10,\tBrine,\tNaCl"""
EXPERIMENTS = """experiment_id,\tuser_id,\texperiment_compound_ids,\texperiment_run_time
1,\t1,\t1;2,\t10
2,\t1,\t2;10,\t15
3,\t42,\t10;2;10,\t90
4,\t7,\t2;1,\t4
5,\t7,\t10,\t8"""
# By hand: researcher 1 used 2 twice, 42 used 10 twice, and 7 used each compound once.
PICKS = {MOST_FREQUENT: [(1, 2), (7, 1), (7, 2), (7, 10), (42, 10)],
         LEGACY: [(1, 1), (7, 1), (7, 2), (7, 10), (42, 10)]}


@pytest.fixture(scope="module")
def sample_dir():
    d = tempfile.mkdtemp(prefix="lab-sample-")
    for name, text in (("users_sample.csv", USERS), ("compounds_sample.csv", COMPOUNDS),
                       ("user_experiments_sample.csv", EXPERIMENTS)):
        with open(os.path.join(d, name), "w") as f:
            f.write(text)
    return d


def test_clean_column_names(spark):
    from assayflow.functions.text import clean_column_names, strip_delimiters_all
    df = spark.createDataFrame([(1, "Lee, Jr\t", 5)], "`id,` BIGINT, `\tlabel,` STRING, `n` INT")
    cleaned = strip_delimiters_all(clean_column_names(df))
    assert cleaned.columns == ["id", "label", "n"]
    assert tuple(cleaned.first()) == (1, "Lee Jr", 5)
