import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tarmac.functions.jsondoc import json_set, json_string
from tarmac.plans import users

DOMAIN = "@example.net"
# A made-up credential value with quotes and a backslash, to check escaping.
VALUE = 'new "hash" \\ value'


def load(data_dir):
    return pq.read_table(f"{data_dir}/user_entity.parquet").to_pylist()


def obj(text):
    try:
        d = json.loads(text)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_user_names(spark, odd_dir):
    got = {r.id: r.json_name for r in users.run_user_names(spark, odd_dir).collect()}
    want = {}
    for r in load(odd_dir):
        d = obj(r["json"])
        want[r["id"]] = as_text(d.get("name")) if d is not None else None
    assert got.keys() == want.keys()
    for k, v in want.items():
        if isinstance(v, str) and v[:1] in "{[":
            assert json.loads(got[k]) == json.loads(v)
        else:
            assert got[k] == v, k


def auth_section(d):
    am = d.get("authenticationMechanism") if d else None
    return am if isinstance(am, dict) else None


def test_user_auth_summary(spark, odd_dir):
    want = {}
    for r in load(odd_dir):
        am = auth_section(obj(r["json"]))
        t = as_text(am.get("authType")) if am else None
        cfg = am.get("config") if am else None
        has = isinstance(cfg, dict) and cfg.get("password") is not None
        n, p = want.get(t, (0, 0))
        want[t] = (n + 1, p + has)
    got = {r.auth_type: (r.n_users, r.n_with_password) for r in users.run_user_auth_summary(spark, odd_dir).collect()}
    assert got == want


def test_bulk_password_reset(spark, odd_dir):
    rows = load(odd_dir)
    out = users.bulk_password_reset(users.read_table(spark, odd_dir, "user_entity"), DOMAIN, VALUE,
                                    target="test_users.user_entity")
    got = {r.id: r for r in out.collect()}
    matching = [r for r in rows if r["email"].endswith(DOMAIN)]
    assert set(got) == {r["id"] for r in matching} and matching
    for r in matching:
        d = obj(r["json"])
        am = auth_section(d)
        if am is not None and isinstance(am.get("config"), dict):
            am["config"]["password"] = VALUE
        assert json.loads(got[r["id"]].json) == d
        assert got[r["id"]].name == as_text(d.get("name"))
    stored = {r.id: r.json for r in spark.table("test_users.user_entity").collect()}
    for r in rows:
        if not r["email"].endswith(DOMAIN):
            assert stored[r["id"]] == r["json"]


def test_json_set_edges(spark):
    # Made-up documents covering a missing parent, a missing last key and a null parent.
    docs = ['{"a": {"b": {"c": 1, "d": [1, 2.5]}}, "z": "keep"}', '{"a": {"b": {}}}', '{"a": {}}',
            '{"a": null}', '{"a": {"b": "text"}}', 'not json']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = [r[0] for r in df.select(json_set(F.col("doc"), ["a", "b", "c"], F.lit("v"))).collect()]
    assert json.loads(got[0]) == {"a": {"b": {"c": "v", "d": [1, 2.5]}}, "z": "keep"}
    assert json.loads(got[1]) == {"a": {"b": {"c": "v"}}}
    assert got[2:] == docs[2:]
    nulls = df.select(json_set(F.col("doc"), ["a", "b", "c"], F.lit(None))).collect()
    assert all(r[0] is None for r in nulls)
    assert spark.range(1).select(json_string(F.lit('q"\\'))).first()[0] == '"q\\"\\\\"'


def test_json_set_keeps_large_numbers_and_finds_repeated_keys(spark):
    # Made-up documents; a variant can hold none of them as they are.
    long = "123456789" * 5
    docs = {
        '{"n": %s, "a": {"b": {"c": "old"}}}' % long: '{"n": %s, "a": {"b": {"c": "v\\""}}}' % long,
        '{"a":{"b":{ }}, "x": [1e400, -2.5E+999]}': '{"a":{"b":{"c":"v\\"" }}, "x": [1e400, -2.5E+999]}',
        '{"a": {"b": {"c": 1, "c": {"c": 2}}, "b": {"d": 3}}, "a": null}': '{"a": {"b": {"c": "v\\"", "c": "v\\""}, "b": {"c":"v\\"","d": 3}}, "a": null}',
        '{"n": 1, "n": 2, "a": []}': '{"n": 1, "n": 2, "a": []}',
        '{"n": 1e400, "a": {"b": {"c": NaN}}}': '{"n": 1e400, "a": {"b": {"c": NaN}}}',
        " [1e400] ": " [1e400] ",
        '{"a": {"b": {"c": 1, "c": 2}}} x': '{"a": {"b": {"c": 1, "c": 2}}} x',
        "": "",
    }
    df = spark.createDataFrame([(d,) for d in [*docs, None]], "doc string")
    got = [r[0] for r in df.select(json_set(F.col("doc"), ["a", "b", "c"], F.lit('v"'))).collect()]
    assert [g and g.replace('"c": "v', '"c":"v') for g in got] == [d.replace('"c": "v', '"c":"v') for d in docs.values()] + [None]


def test_user_queries_match_oracle(spark, odd_dir, sf_mid):
    from row_helpers import assert_same_rows, duck, duck_rows, read_sql, spark_rows

    for d in (odd_dir, sf_mid):
        for name in ("user_names", "user_auth_summary"):
            got = spark_rows(getattr(users, f"run_{name}")(spark, d))
            assert_same_rows(got, duck_rows(duck(d), read_sql(name)))
