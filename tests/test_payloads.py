import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecask.functions.payloads import check_envelopes, check_values, encode_payload, explode_rows, route_views
from timecask.functions.times import epoch_seconds
from timecask.views import PERSON, FeatureView

from tests.payload_rules import check_envelope, check_value

SMALL = FeatureView(name="small", join_keys=("a",), timestamp_field="t",
                    features=(("b", "String"),), key_types=(("a", "Int64"),))


def _check(spark, payloads, view):
    df = spark.createDataFrame([(i, None if p is None else p.encode()) for i, p in enumerate(payloads)],
                               "i int, value binary")
    return {r["i"]: (r["reason"], r["n_rows"]) for r in check_values(df, "value", view).collect()}


def test_payload_edge_table(spark):
    # Made-up payloads for the test, several deliberately broken.
    cases = [
        ('{"a":[1,2],"b":["x","y"],"t":[0,1]}', (None, 2)),
        ('{"a":[],"b":[],"t":[]}', (None, 0)),
        ('{"a":[1,2],"b":["x"],"t":[0,1]}', ("uneven_lists", None)),
        ('{"a":[1,2],"t":[0,1]}', ("missing_column", None)),
        ('{"a":[1,2],"b":"x","t":[0,1]}', ("not_a_list", None)),
        ('{"a":["z"],"b":["x"],"t":[0]}', ("wrong_type", None)),
        ('{"a":[1],"b":[5],"t":[0]}', ("wrong_type", None)),
        ('{"a":[1.5],"b":["x"],"t":[0]}', ("wrong_type", None)),
        ('{oops', ("bad_json", None)),
        ('[1, 2]', ("bad_json", None)),
        ('{"a":[1],"b":["x"],"t":[0]} trailing', ("bad_json", None)),
        ('{"a":[null],"b":["x"],"t":[0]}', ("null_key_or_time", None)),
        ('{"a":[1],"b":[null],"t":[0],"extra":{"z":1}}', (None, 1)),
        ('{"a":null,"b":["x"],"t":[0]}', ("not_a_list", None)),
        ('\n\t {"a":[3],"b":["x"],"t":[0]}\n', (None, 1)),
        ('{"a":[3],"b":["x"],"t":[0', ("bad_json", None)),
        (None, ("empty_value", None)),
    ]
    got = _check(spark, [p for p, _ in cases], SMALL)
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_invalid_utf8_is_bad_json(spark):
    # Made-up bytes that are not UTF-8.
    df = spark.createDataFrame([(0, b'{"a":[1],"b":["\xff"],"t":[0]}')], "i int, value binary")
    assert check_values(df, "value", SMALL).collect()[0]["reason"] == "bad_json"


def test_rows_decode_times_and_text(spark):
    payload = {"entity_no": [7, 8], "title": ["Dr", None], "firstname": ["Zoë", "Zoë"],
               "surname": ["x", "y"], "date_of_birth": [-1, -86400], "sys_eff_to": [0, 1],
               "sys_eff_from": [1577880000, 1609437600]}
    escaped = json.dumps(payload)
    raw = json.dumps(payload, ensure_ascii=False)
    df = spark.createDataFrame([(0, escaped.encode()), (1, raw.encode())], "rec int, value binary")
    rows = explode_rows(check_values(df, "value", PERSON), "rows", PERSON).collect()
    assert len(rows) == 4
    by = {(r["rec"], r["pos"]): r for r in rows}
    for rec in (0, 1):
        assert by[(rec, 0)]["firstname"] == "Zoë"
        assert by[(rec, 1)]["title"] is None
        assert by[(rec, 0)]["date_of_birth"] == datetime(1969, 12, 31, 23, 59, 59)
        assert by[(rec, 1)]["sys_eff_from"] == datetime(2020, 12, 31, 18, 0)


def test_epoch_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame([(datetime(1969, 12, 31, 23, 59, 58, 500000),), (datetime(1970, 1, 1, 0, 0, 1, 900000),),
                                (None,)], "t timestamp")
    got = [r[0] for r in df.select(epoch_seconds("t")).collect()]
    assert got == [-1, 1, None]


def test_encode_then_decode_round_trip(spark):
    rows = [(1, "Mr", "Zoë", None, datetime(1960, 5, 1, 3, 4, 5, 999999), datetime(2020, 1, 1), datetime(2019, 1, 1, 12))]
    df = spark.createDataFrame(rows, PERSON.schema())
    enc = df.select(F.lit(0).alias("rec"), encode_payload(PERSON).alias("value"))
    text = enc.collect()[0]["value"].decode()
    assert json.loads(text) == {"entity_no": [1], "title": ["Mr"], "firstname": ["Zoë"], "surname": [None],
                                "date_of_birth": [int((datetime(1960, 5, 1, 3, 4, 5, 999999) - datetime(1970, 1, 1)).total_seconds())],
                                "sys_eff_to": [1577836800],
                                "sys_eff_from": [1546344000]}
    back = explode_rows(check_values(enc, "value", PERSON), "rows", PERSON).collect()[0]
    # Before 1970, cutting toward zero moves the time forward to the whole second.
    assert back["date_of_birth"] == datetime(1960, 5, 1, 3, 4, 6)
    assert back["firstname"] == "Zoë"


def test_envelopes_match_rules(spark):
    payload = '{"entity_no":[1],"title":["Mr"],"firstname":["a"],"surname":["b"],"date_of_birth":[0],"sys_eff_to":[0],"sys_eff_from":[5]}'
    # Made-up request bodies for the test, most of them deliberately malformed.
    bodies = [
        '{"push_source_name":"person_push","to":"online","df":%s}' % payload,
        '{"push_source_name":"person_push","df":%s}' % payload,
        '{"push_source_name":"person_push","to":"ONLINE","df":%s}' % payload,
        '{"push_source_name":"person_push","to":"online ","df":%s}' % payload,
        '{"push_source_name":"person_push","to":null,"df":%s}' % payload,
        '{"push_source_name":"person_push","to":"both","df":%s}' % payload,
        '{"push_source_name":"Person_Push","to":"online","df":%s}' % payload,
        '{"push_source_name":5,"to":"online","df":%s}' % payload,
        '{"to":"online","df":%s}' % payload,
        '{"push_source_name":"person_push","to":"offline"}',
        '{"push_source_name":"person_push","to":"offline","df":"text"}',
        '{"push_source_name":"legacy_push","to":"online_and_offline","df":{"entity_no":[null],"title":[null],"firstname":[null],"surname":[null],"date_of_birth":[null],"sys_eff_to":[null],"sys_eff_from":[1]}}',
        'not json',
        '{"push_source_name":"person_push","to":"online","df":%s' % payload,
    ]
    sources = {"person_push", "legacy_push"}
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id int, body string")
    got = {r["request_id"]: (r["reason"], r["direction"]) for r in
           check_envelopes(df, "body", PERSON, sorted(sources)).collect()}
    for i, b in enumerate(bodies):
        reason, direction, _ = check_envelope(b, sources)
        assert got[i][0] == reason, (i, b)
        if reason is None:
            assert got[i][1] == direction


def test_route_views(spark):
    views = [FeatureView("v1", ("k",), "t", (), push_source_name="s1"),
             FeatureView("v2", ("k",), "t", (), push_source_name="s1"),
             FeatureView("v3", ("k",), "t", (), push_source_name="s2")]
    df = spark.createDataFrame([("s1",), ("s2",), ("s3",), (None,)], "src string")
    got = [sorted(r[0]) for r in df.select(route_views(F.col("src"), views)).collect()]
    assert got == [["v1", "v2"], ["v3"], [], []]


def test_rules_are_consistent():
    assert check_value(None) == ("empty_value", None)
    assert check_value(b'{"x": 1}')[0] == "missing_column"
    assert datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=-1) < datetime(1970, 1, 1, tzinfo=timezone.utc)
    assert T.StringType() == PERSON.feature_type("title")


def test_text_after_the_first_value_is_not_json(spark):
    from pyspark.sql import functions as F

    from timecask.functions.payloads import parse_any

    texts = {"12": True, "12 34": False, '{"a":1}': True, '{"a":1} {"b":2}': False, '{"a":1} junk }': False, "1],[2": False,
             " [1, 2] ": True, "": False}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_any(F.col("t")).isNotNull().alias("ok"))
    assert {r["t"]: r["ok"] for r in got.collect()} == texts


def test_times_beyond_the_calendar_are_rejected(spark):
    from timecask.functions.payloads import check_values
    from timecask.views import PERSON

    def payload(seconds: int) -> bytearray:
        one = {"entity_no": 5, "title": "Ms", "firstname": "Ada", "surname": "Moss", "date_of_birth": 0, "sys_eff_to": 0}
        return bytearray(json.dumps({k: [v] for k, v in {**one, "sys_eff_from": seconds}.items()}).encode())

    df = spark.createDataFrame([(1, payload(1_700_000_000)), (2, payload(1_700_000_000_000_000))], "i int, value binary")
    checked = check_values(df, "value", PERSON).collect()
    assert {r["i"]: (r["reason"], len(r["rows"] or [])) for r in checked} == {1: (None, 1), 2: ("wrong_type", 0)}
