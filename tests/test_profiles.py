"""Person documents against a plain-Python reading of both declared schemas."""

from __future__ import annotations

import json
import os

import pytest

from unravel.plans import profiles

GOOD = {"name": "Ann", "age": 30, "hobby": {"1": {"first": "go", "second": " x "}, "2": {"first": "tea"}}}
KEYS = [
    [GOOD], [GOOD, None, {"name": None}], [], {}, None, "text", 5, [[GOOD]], ["a", GOOD], {"a": GOOD, "b": None}, {"a": {"name": "B", "hobby": None}, "b": {}},
    {"a": {"hobby": {}}}, {"a": {"hobby": {"1": None, "2": {}}}}, {"a": {"hobby": {"first": "x", "second": "y"}}}, {"a": 1}, {"a": GOOD, "b": {"hobby": "x"}}, GOOD,
    *([{"name": "Age", "age": age}] for age in ("30", 30.5, -4, 2**31, 2**70, True, {}, None)), [{"hobby": []}], [{"hobby": {"1": 5}}], [{"NAME": "x", "Age": 3}],
]
# Made-up documents: each shape of key, then texts that aren't one JSON object.
BODIES = [json.dumps({"key": k}) for k in KEYS] + [json.dumps({"key": [GOOD]}, indent=2), "{}", '{"other": 1}', '{"key": [{"name": "a", "name": "b"}]}', '{"key": {"a": {"name": "1"}, "a": {"name": "2"}}}']
BROKEN = ["", " ", "[]", "null", "5", '{"key": []} junk', '{"key": []}{}', "{'key': []}", '{"key": [', '|{"key": []}', '{"key": [{"age": 1,}]}', '[{"key": []}]']


def age(p):
    a = p.get("age")
    return a if isinstance(a, int) and not isinstance(a, bool) and -(2**31) <= a < 2**31 else None


def hobbies(p):
    h = p.get("hobby")
    if isinstance(h, dict) and all(x is None or isinstance(x, dict) for x in h.values()):
        return {k: x and (x.get("first"), x.get("second")) if x != {} else (None, None) for k, x in h.items()}
    return None


def hobby_fits(p):
    return p.get("hobby") is None or hobbies(p) is not None


def fits(p):
    return p is None or isinstance(p, dict) and (p.get("age") is None or age(p) is not None) and hobby_fits(p)


def read(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("profiles"))
    rows = list(enumerate(BODIES + BROKEN))
    spark.createDataFrame(rows, "doc_id long, body string").write.parquet(os.path.join(path, "profile_docs.parquet"))
    return path, rows


def collected(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def by_text(rows):
    return sorted(rows, key=repr)


def test_list_schema(spark, folder):
    path, rows = folder
    keys = {i: (read(body) or {}).get("key") for i, body in rows}
    people = [(i, pos, p) for i, k in keys.items() if isinstance(k, list) for pos, p in enumerate(k) if isinstance(p, dict)]
    count = lambda p: None if hobbies(p) is None else len(hobbies(p))
    assert collected(profiles.parse_json_array_of_struct(spark, path)) == by_text((i, pos, p.get("name"), age(p), count(p)) for i, pos, p in people)
    flat = [(i, pos, p.get("name"), h, *(x or (None, None))) for i, pos, p in people for h, x in (hobbies(p) or {None: None}).items()]
    assert collected(profiles.profile_hobbies_flat(spark, path)) == by_text(flat)
    nested = {r.doc_id: r.key for r in profiles.select_nested_column(spark, path).collect()}
    for i, k in keys.items():
        assert (nested[i] is None) == (not isinstance(k, list))
        if isinstance(k, list):
            assert [None if p is None else (p.name, p.age, p.hobby and {n: h and tuple(h) for n, h in p.hobby.items()}) for p in nested[i]] == [
                (p.get("name"), age(p), hobbies(p)) if isinstance(p, dict) else None for p in k
            ]


def test_misfits_keep_their_text(spark, folder):
    path, rows = folder
    expected = []
    for i, body in rows:
        doc = read(body)
        k = (doc or {}).get("key")
        good = doc is not None and (k is None or isinstance(k, list) and all(map(fits, k)))
        expected.append((i, len(k) if isinstance(k, list) else None, None if good else body))
    assert collected(profiles.parse_json_permissive(spark, path)) == by_text(expected)


def test_map_schema(spark, folder):
    path, rows = folder
    expected = []
    for i, body in rows:
        k = (read(body) or {}).get("key")
        if isinstance(k, dict) and all(p is None or isinstance(p, dict) and hobby_fits(p) for p in k.values()):
            for name, p in k.items():
                p = p or {}
                expected += [(i, name, p.get("name"), age(p), h, *(x or (None, None))) for h, x in (hobbies(p) or {None: None}).items()]
    assert collected(profiles.parse_json_map_of_struct(spark, path)) == by_text(expected)


def test_which_schema_conforms(spark, folder):
    path, rows = folder
    expected = []
    for i, body in rows:
        k = (read(body) or {}).get("key")
        as_list, as_map = isinstance(k, list) and all(map(fits, k)), isinstance(k, dict) and all(map(fits, k.values()))
        expected.append((i, as_list, as_map, len(k) if as_list or as_map else None))
    assert collected(profiles.profile_document_parse(spark, path)) == by_text(expected)
