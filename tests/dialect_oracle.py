"""A plain-Python, line-by-line reading of the upload dialect, used as the expected
result for the Spark parser.  Deliberately simple and slow."""

from __future__ import annotations

import re

KINDS = {
    "users": ["user_id", "name", "email", "signup_date"],
    "compounds": ["compound_id", "compound_name", "compound_structure"],
    "user_experiments": ["experiment_id", "user_id", "experiment_compound_ids", "experiment_run_time"],
}
IDS = {"users": ["user_id"], "compounds": ["compound_id"], "user_experiments": ["experiment_id", "user_id"]}
BIGINT_MAX = 2 ** 63 - 1


def _digits(v):
    return v is not None and re.fullmatch(r"[0-9]+", v) is not None and int(v) <= BIGINT_MAX


def _kind(file_name):
    seg = file_name.rsplit("/", 1)[-1]
    return seg[:seg.rfind("_")] if "_" in seg else ""


def parse(rows):
    """rows: iterable of (upload_id, file_name, line_no, line).

    Returns (records by kind, quarantine rows, header names, per-line status)."""
    files = {}
    for upload_id, file_name, line_no, line in rows:
        files.setdefault(upload_id, []).append((line_no, file_name, line))
    records = {k: [] for k in KINDS}
    quarantine, headers, status = [], [], {}
    for upload_id, lines in files.items():
        lines.sort()
        hnames = None
        for line_no, file_name, line in lines:
            kind = _kind(file_name)
            text = line[:-1] if line.endswith("\r") else line
            if text.strip(" ") == "":
                status[(upload_id, line_no)] = (kind, "blank")
                continue
            if hnames is None:
                parts = text.split("\t")
                hnames = [p.replace(",", "").replace(" ", "").replace("\t", "").lower() for p in parts]
                for i, p in enumerate(parts, 1):
                    headers.append((upload_id, i, p.replace(",", "").replace("\t", "").strip(" ")))
                status[(upload_id, line_no)] = (kind, "header")
                continue
            fields = [f.replace(",", "").replace("\t", "") for f in text.split("\t")]
            reason = None
            if kind not in KINDS:
                reason = "bad_kind"
            elif sorted(hnames) != sorted(KINDS[kind]):
                reason = "bad_header"
            elif len(fields) != len(hnames):
                reason = "field_count"
            else:
                rec = dict(zip(hnames, fields))
                if not all(_digits(rec[c]) for c in IDS[kind]):
                    reason = "bad_id"
                elif kind == "user_experiments":
                    rt = rec["experiment_run_time"]
                    if rt not in ("NA", "") and not (re.fullmatch(r"-?[0-9]+", rt) and abs(int(rt)) <= BIGINT_MAX):
                        reason = "bad_number"
            if reason:
                quarantine.append((upload_id, line_no, file_name, reason, line))
                status[(upload_id, line_no)] = (kind, "rejected")
                continue
            status[(upload_id, line_no)] = (kind, "record")
            if kind == "users":
                last = hnames[-1]
                val = {c: (None if c == last and rec[c] in ("NA", "") else rec[c]) for c in KINDS[kind]}
                records[kind].append((upload_id, line_no, int(rec["user_id"]), val["name"], val["email"],
                                      val["signup_date"]))
            elif kind == "compounds":
                s = rec["compound_structure"]
                records[kind].append((upload_id, line_no, int(rec["compound_id"]), rec["compound_name"],
                                      None if s in ("NA", "") else s))
            else:
                rt = rec["experiment_run_time"]
                records[kind].append((upload_id, line_no, int(rec["experiment_id"]), int(rec["user_id"]),
                                      rec["experiment_compound_ids"], None if rt in ("NA", "") else int(rt)))
    return records, quarantine, headers, status


def summary(status):
    out = {}
    files = {}
    for (upload_id, _), (kind, st) in status.items():
        row = out.setdefault(kind, {"records": 0, "rejected": 0, "skipped": 0})
        files.setdefault(kind, set()).add(upload_id)
        if st == "record":
            row["records"] += 1
        elif st == "rejected":
            row["rejected"] += 1
        else:
            row["skipped"] += 1
    return {(k, len(files[k]), v["records"], v["rejected"], v["skipped"]) for k, v in out.items()}
