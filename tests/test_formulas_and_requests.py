"""Molar masses, over-long compound ids, and what is stored about a person."""

import json
from collections import Counter
from datetime import datetime, timezone

import pytest

from assayflow.operators.formulas import molar_masses
from assayflow.operators.quality import orphan_experiments
from assayflow.plans import ingest, upkeep
from assayflow.sources.tables import COMPOUNDS, LabTables


def test_compositions_and_masses(spark):
    texts = {"C2H7N.HCl": ("C2H8ClN", 81.543), " H2O\t": ("H2O", 18.015), "2H2O.CO": ("CH4O3", 64.04), "CoCl2": ("Cl2Co", 129.833), "NaCl": ("ClNa", 58.44),
             "TcO2": ("O2Tc", None), "H02": ("H2", 2.016), "": (None, None), None: (None, None), "c6h6": (None, None), "H0": (None, None), "H2O.": (None, None),
             "Xx2": (None, None), "C H": (None, None), "H" + "9" * 30: (None, None), "C" + ".H2O" * 2000: ("CH4000O2000", 36042.011)}
    rows = [(n, None, text) for n, text in enumerate(texts)]
    got = {r.compound_id: (r.composition, r.molar_mass) for r in molar_masses(spark.createDataFrame(rows, COMPOUNDS)).collect()}
    for n, (composition, mass) in enumerate(texts.values()):
        assert got[n] == (composition, None if mass is None else pytest.approx(mass, abs=1e-6)), list(texts)[n]


def test_ids_beyond_64_bits_are_unknown_compounds(spark):
    runs = spark.createDataFrame([(1, 5, "9" * 20), (1, 5, f"7;{'9' * 20}"), (2, 5, "7")], "experiment_id BIGINT, user_id BIGINT, experiment_compound_ids STRING")
    known = spark.createDataFrame([(5,)], "user_id BIGINT"), spark.createDataFrame([(7, None, None)], COMPOUNDS)
    assert [tuple(r) for r in orphan_experiments(runs, *known).collect()] == [(1, "unknown_compound", 2)]


def test_everything_about_the_requesters_and_nobody_else(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    lab, folder = LabTables(spark, d), tmp_path / "personal"
    ids = {r.user_id for r in lab.researchers.where("user_id % 50 = 0").collect()}
    want = Counter()
    sources = {"researchers": [lab.researchers], "experiments": [lab.experiments], "experiment_changes": [lab.experiment_changes],
               "upload_lines": [ingest.parse_researcher_uploads(spark, d), ingest.parse_experiment_uploads(spark, d)]}
    for source, tables in sources.items():
        for row in (r for table in tables for r in table.collect() if r.user_id in ids):
            values = {k: int(v.replace(tzinfo=timezone.utc).timestamp() * 1_000_000) // 1000 if isinstance(v, datetime) else v for k, v in row.asDict().items()}
            want[row.user_id, source, json.dumps(values, sort_keys=True)] += 1
    asked = lab.researchers.where("user_id % 50 = 0")
    got = Counter((r.user_id, r.source, json.dumps(json.loads(r.record), sort_keys=True)) for r in upkeep.stored_about(asked, lab, str(folder)).collect())
    assert got == want and {source for _, source, _ in got} == set(sources)
    for person in folder.glob("user_id=*"):
        records = [json.loads(json.loads(line)["record"]) for file in person.glob("*.json") for line in file.read_text().splitlines()]
        assert {r["user_id"] for r in records} == {int(person.name.split("=")[1])}
