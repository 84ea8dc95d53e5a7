"""Plain-Python versions of the session rules, used as a brute-force check of the Spark jobs.

They read the test tables with PyArrow and follow the rules one row at a
time, which is only practical on the small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

GOLD_COLUMNS = ["mongo_id", "client_id", "client_name", "user_ID", "name", "channel", "services",
                "symptoms", "Quantos_dias_suspeitando_covid", "Teve_contato_com_alguem_de_covid",
                "diagnostic", "atendimento_humano", "nota_usuario", "created_at_utc"]
DOC_COLUMNS = ["_id", "client_id", "client_name", "user_ID", "name", "channel", "symptoms", "services",
               "questions", "diagnostic", "atendimento_humano", "nota_usuario", "created_at"]
DAYS, CONTACT = "Quantos_dias_suspeitando_covid", "Teve_contato_com_alguem_de_covid"

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:?\d{2})$")


def table(tables_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def parse_iso(text):
    """The instant (naive UTC) of ISO 8601 text with a mandatory offset; None when invalid."""
    if not isinstance(text, str):
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                            int((frac or "0").ljust(9, "0")[:6]))
    except ValueError:
        return None
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        digits = off[1:].replace(":", "")
        value -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return value


def created(doc):
    c = doc.get("created_at")
    return parse_iso(c.get("$date")) if isinstance(c, dict) else None


def oid(doc):
    i = doc.get("_id")
    return i.get("$oid") if isinstance(i, dict) else None


def _typed(value, kind):
    if kind == "str":
        return value if isinstance(value, str) else None
    if kind == "bool":
        return value if isinstance(value, bool) else None
    if kind == "long":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    raise ValueError(kind)


def typed_document(raw: dict) -> dict:
    """A JSON document fitted to the declared document schema: wrong types become null."""
    def wrapper(v, key):
        return {key: _typed(v.get(key), "str")} if isinstance(v, dict) else None

    def str_array(v):
        return [_typed(x, "str") for x in v] if isinstance(v, list) else None

    def questions(v):
        if not isinstance(v, list):
            return None
        return [{DAYS: _typed(q.get(DAYS), "long"), CONTACT: _typed(q.get(CONTACT), "bool")}
                if isinstance(q, dict) else None for q in v]

    return {
        "_id": wrapper(raw.get("_id"), "$oid"),
        "client_id": _typed(raw.get("client_id"), "str"),
        "client_name": _typed(raw.get("client_name"), "str"),
        "user_ID": _typed(raw.get("user_ID"), "str"),
        "name": _typed(raw.get("name"), "str"),
        "channel": _typed(raw.get("channel"), "str"),
        "symptoms": str_array(raw.get("symptoms")),
        "services": _typed(raw.get("services"), "str"),
        "questions": questions(raw.get("questions")),
        "diagnostic": _typed(raw.get("diagnostic"), "str"),
        "atendimento_humano": _typed(raw.get("atendimento_humano"), "bool"),
        "nota_usuario": _typed(raw.get("nota_usuario"), "long"),
        "created_at": wrapper(raw.get("created_at"), "$date"),
    }


def landed_docs(tables_dir: str, with_file: bool = False) -> list[dict]:
    seen, out = set(), []
    for f in table(tables_dir, "landed_files"):
        if f["file_name"] in seen:
            continue
        seen.add(f["file_name"])
        try:
            body = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for raw in body:
            doc = typed_document(raw if isinstance(raw, dict) else {})
            if with_file:
                doc = {"file_name": f["file_name"], **doc}
            out.append(doc)
    return out


def invalid_files(tables_dir: str) -> set[str]:
    bad = set()
    for f in table(tables_dir, "landed_files"):
        try:
            ok = isinstance(json.loads(f["body"]), list)
        except ValueError:
            ok = False
        if not ok:
            bad.add(f["file_name"])
    return bad


def _at(questions, i, field):
    if not questions or len(questions) <= i or questions[i] is None:
        return None
    return questions[i].get(field)


def by_name(questions, field):
    for q in questions or []:
        if q is not None and q.get(field) is not None:
            return q[field]
    return None


def refine(doc: dict) -> dict:
    inst = created(doc)
    q = doc.get("questions")
    return {
        "mongo_id": oid(doc), "client_id": doc["client_id"], "client_name": doc["client_name"],
        "user_ID": doc["user_ID"], "name": doc["name"], "channel": doc["channel"],
        "services": doc["services"], "symptoms": doc["symptoms"],
        DAYS: _at(q, 1, DAYS), CONTACT: _at(q, 0, CONTACT),
        "diagnostic": doc["diagnostic"], "atendimento_humano": doc["atendimento_humano"],
        "nota_usuario": doc["nota_usuario"],
        "created_at_utc": None if inst is None else inst + dt.timedelta(hours=3),
    }


def freeze(v):
    if isinstance(v, dict):
        return tuple(freeze(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(freeze(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(freeze(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return [freeze(r) for r in df.collect()]


def dict_rows(dicts: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(freeze(d[c]) for c in columns) for d in dicts]
