"""Properties: results do not depend on partitioning or row order, plans stay in the JVM,
and token parsing agrees with a plain-Python reading on random lists."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayflow.functions.tokens import split_list, valid_compound_ids
from assayflow.operators.features import build_feature_table
from assayflow.operators.picks import LEGACY, MOST_FREQUENT
from assayflow.sources.tables import LabTables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_feature_table_ignores_partitioning_and_order(spark, data_root):
    t = LabTables(spark, f"{data_root}/odd")
    for policy in (MOST_FREQUENT, LEGACY):
        base = build_feature_table(t.researchers, t.experiments, t.compounds, policy)
        shuffled = build_feature_table(
            t.researchers.repartition(5).orderBy(F.rand(1)),
            t.experiments.repartition(7, "experiment_id").orderBy(F.rand(2)),
            t.compounds.repartition(3), policy)
        assert _rows(base) == _rows(shuffled)


def test_feature_plan_has_no_python_cartesian_or_global_sort(spark, data_root):
    t = LabTables(spark, f"{data_root}/sf0.001")
    plan = build_feature_table(t.researchers, t.experiments, t.compounds)._jdf.queryExecution() \
        .executedPlan().toString()
    for banned in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython"):
        assert banned not in plan
    assert not re.search(r"Sort \[[^\n]*\], true", plan)  # no global (range-partitioned) sort


# Made-up token soup: digits with leading zeros and blanks, junk words, empty tokens.
TOKEN = st.one_of(
    st.from_regex(r"0{0,3}[0-9]{1,6}", fullmatch=True),
    st.from_regex(r" {0,2}[0-9]{1,4} {0,2}", fullmatch=True),
    st.sampled_from(["", " ", "n/a", "CMPD-12", "1.5", "-3", "٣", "12a"]),
)
LISTS = st.lists(st.one_of(st.none(), st.lists(TOKEN, min_size=1, max_size=6).map(";".join)),
                 min_size=1, max_size=25)


def _python_valid(lst):
    if lst is None:
        return []
    out = []
    for tok in lst.split(";"):
        t = tok.strip(" ")
        if re.fullmatch(r"[0-9]+", t) and int(t) < 2 ** 63:
            out.append(int(t))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lists=LISTS)
def test_token_parsing_matches_python(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i INT, s STRING")
    got = {r["i"]: (r["ids"], r["raw"]) for r in df.select(
        "i", valid_compound_ids("s").alias("ids"), split_list("s").alias("raw")).collect()}
    for i, v in enumerate(lists):
        ids, raw = got[i]
        assert ids == (None if v is None else _python_valid(v))
        assert raw == (None if v is None else v.split(";"))
