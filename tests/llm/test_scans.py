import re
import time
from importlib.resources import files

from pyspark.sql import functions as F

from assayflow.llm import secrets
from assayflow.llm.license_texts import LICENSES
from assayflow.llm.licenses import scan_licenses
from assayflow.llm.secrets import extend_ledger, find_secrets, secrets_by_path, spans, update_ledger

# Made-up credentials for the tests.
KEY, HEX = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
SECRETS = [(1, f'token = "{HEX}" and {KEY}'), (2, None), (3, ""), (4, "PassWord: short"), (5, "token=token: abcdef"),
           (6, f"é漢 api_key='abc/def+1' {HEX[:23]}g {HEX}"), (7, "AKIA" + "A" * 15), (8, "x " * 40_000 + "secret=abcdefg"),
           (9, f'token = "{HEX}" and {KEY}'), (9, f'token = "{HEX}" and {KEY}'), (None, "toKen=1234567 paſſword=abcdefgh")]


def by_definition(text):
    """The rules as stated: find runs first, then drop those that are too short."""
    found = [(m.start(), 0, "assign", m.end()) for m in secrets.RULES[0][1].finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_spans_of_every_version(table):
    docs = table(SECRETS).withColumn("findings", F.lit("clash"))
    got = sorted((repr(r[0]), r[1]) for r in secrets_by_path(docs).select("doc_id", spans(F.col("findings"))).collect())
    assert got == sorted((repr(i), by_definition(t)) for i, t in SECRETS)
    assert find_secrets("token=token: abcdef") == [] and len(find_secrets(SECRETS[0][1])) == 3
    assert secrets_by_path(docs.where("false")).count() == 0


def test_ledger_is_scanned_once_and_again_under_new_rules(table, monkeypatch):
    docs = table(SECRETS)
    ledger = update_ledger(docs.where("doc_id < 5"))
    assert ledger.count() == 3  # null and empty are one content
    assert update_ledger(docs, ledger).count() == 5
    assert update_ledger(docs.where("doc_id < 5"), ledger).count() == 0
    alone = sorted(map(repr, secrets_by_path(docs).collect()))
    assert sorted(map(repr, secrets_by_path(docs, ledger).collect())) == alone
    old = ledger.withColumn("rules", F.lit("older"))
    assert update_ledger(docs, old).count() == 8


def test_licences_survive_changes_that_do_not_matter(table):
    mit = LICENSES["MIT"]
    rows = [(1, mit), (2, "Copyright (c) 2021 A. Person\nAll rights reserved.\n" + mit.upper().replace(",", " ,").replace("\n", "\n * ")),
            (3, mit.replace("sublicense", "sub-licence")), (4, mit + " extra"), (5, None), (6, ""),
            (7, "Some prose.\nlicenced under the  APACHE licence, version 2.0\nmore"), (8, "prose licensed under CC BY-NC 4.0."),
            (9, "Released under the MIT License.\n" * 3 + "Licensed under CC BY-NC 4.0."), (None, "released under the MIT licence"), (10, "word " * 60_000)]
    rows = [(i, t.replace("licenced", "licensed") if t else t) for i, t in rows]
    docs = table(rows + rows[:1]).withColumns({"license": F.lit(1), "digest": F.lit(2)})
    got = {r.doc_id: (r.license, r.notices) for r in scan_licenses(docs).collect()}
    assert got == {1: ("MIT", []), 2: ("MIT", []), 3: ("MIT", []), 4: (None, []), 5: (None, []), 6: (None, []), 7: (None, ["Apache-2.0"]),
                   8: (None, []), 9: (None, ["CC-BY-NC-4.0", "MIT"]), None: ("MIT", ["MIT"]), 10: (None, [])}
    assert scan_licenses(docs).count() == len(rows) + 1 and scan_licenses(docs.where("false")).count() == 0


def test_notices_stay_with_their_text(table):
    rows = [(i, t) for i in (None, 1) for t in ("a\nReleased under the MIT License.", "b\nLicensed under CC BY 4.0.", "c", None)]
    got = sorted((repr(r.doc_id), r.notices) for r in scan_licenses(table(rows)).collect())
    assert got == sorted((repr(i), n) for i in (None, 1) for n in (["MIT"], ["CC-BY-4.0"], [], []))


def test_whole_texts_titles_and_versions(table):
    folder = files("assayflow.llm").joinpath("license_files")
    want = {name: folder.joinpath(f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0")}
    want |= {"BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\n" + LICENSES["BSD-3-Clause"], "ISC": "ISC License\n" + LICENSES["ISC"],
             "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.", "MPL-1.1": "Released under the Mozilla Public License 1.1"}
    got = scan_licenses(table(enumerate(want.values()))).collect()
    assert {r.doc_id: r.license for r in got} == dict(enumerate(want)) and len(got) == len(want)


def test_blank_lines_take_no_time(table):
    started = time.monotonic()
    blank = ["\n" * 100_000, "\r" * 100_000, " \n" * 50_000, "\r\n" * 50_000 + "Copyright 2020 A. Person"]
    assert all(r.license is None for r in scan_licenses(table(enumerate(blank))).collect())
    assert time.monotonic() - started < 20


def test_stored_ledger_grows_by_new_contents_only(table, tmp_path):
    docs, path = table(SECRETS), str(tmp_path / "ledger")
    assert extend_ledger(docs.where("doc_id < 5"), path).count() == 3
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    ledger = extend_ledger(docs, path)
    assert ledger.count() == 8 == extend_ledger(docs, path).count()
    assert before.items() <= {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}.items()
    update_ledger(docs).write.mode("append").parquet(path)  # as if another run had scanned the same contents
    assert sorted(map(repr, secrets_by_path(docs, extend_ledger(docs, path)).collect())) == sorted(map(repr, secrets_by_path(docs).collect()))
