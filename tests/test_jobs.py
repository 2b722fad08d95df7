"""Jobs over the shared test tables, compared with their SQL or with the plain-Python rules."""

import importlib
import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_root
from tests.payload_rules import check_envelope, check_request, check_value, parse_text, rows_of

from timecask.plans import push, requests, topic

MODULES = ["training", "offline", "topic", "online", "audit", "events", "streams"]


def sql_backed_jobs():
    jobs = []
    for m in MODULES:
        mod = importlib.import_module(f"timecask.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                jobs.append((m, attr[:-4].lower()))
    return sorted(jobs)


@pytest.fixture(scope="module")
def odd():
    root = data_root("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    return root


@pytest.mark.parametrize("module,name", sql_backed_jobs())
def test_job_matches_sql(spark, odd, module, name):
    mod = importlib.import_module(f"timecask.plans.{module}")
    job = getattr(mod, name)
    assert_same_rows(job(spark, odd), duck(odd, getattr(mod, name.upper() + "_SQL")))


def _us(ts):
    return None if ts is None else round(ts.timestamp() * 1e6)


def test_topic_validation_matches_rules(spark, odd):
    recs = pq.read_table(f"{odd}/topic_records.parquet").to_pylist()
    want = {(r["topic"], r["partition"], r["offset"]): check_value(r["value"]) for r in recs}
    got = {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["n_rows"])
           for r in topic.validate_topic_payloads(spark, odd).collect()}
    assert got == want
    decoded = Counter()
    for (_, p, o), (reason, _) in want.items():
        if reason is None:
            value = next(r["value"] for r in recs if r["partition"] == p and r["offset"] == o)
            for i, row in enumerate(rows_of(parse_text(value.decode()))):
                decoded[(p, o, i) + row] += 1
    got_rows = Counter()
    for r in topic.decode_topic_payloads(spark, odd).collect():
        vals = list(r)
        got_rows[tuple(vals[:7] + [_us(v) for v in vals[7:]])] += 1
    assert got_rows == decoded


def test_push_jobs_match_rules(spark, odd):
    reqs = pq.read_table(f"{odd}/push_requests.parquet").to_pylist()
    views = pq.read_table(f"{odd}/feature_views.parquet").to_pylist()
    sources = {v["push_source_name"] for v in views}
    rejected, routed = Counter(), Counter()
    for r in reqs:
        reason, direction, df = check_envelope(r["body"], sources)
        if reason:
            rejected[(r["request_id"], reason)] += 1
            continue
        src = json.loads(r["body"])["push_source_name"]
        for v in views:
            if v["push_source_name"] == src:
                routed[(r["request_id"], v["view_name"], direction, len(df["entity_no"]))] += 1
    assert Counter((x.request_id, x.reason) for x in push.rejected_push_requests(spark, odd).collect()) == rejected
    assert Counter((x.request_id, x.view_name, x.direction, x.n_rows)
                   for x in push.route_push_envelopes(spark, odd).collect()) == routed


def test_request_decoding_matches_rules(spark, odd):
    reqs = pq.read_table(f"{odd}/feature_requests.parquet").to_pylist()
    want = Counter()
    for r in reqs:
        decodable, _, feats, keys, at = check_request(r["endpoint"], r["body"])
        if decodable:
            for i, k in enumerate(keys):
                want[(r["request_id"], i, k, tuple(feats), None if at is None else int(at.timestamp()))] += 1
    got = Counter((x.request_id, x.pos, x.entity_no, tuple(x.features), None if x.at is None else int(x.at.timestamp()))
                  for x in requests.decode_retrieval_requests(spark, odd).collect())
    assert got == want


FEATURES = ["title", "firstname", "surname", "date_of_birth", "sys_eff_to"]
VIEW_COLUMNS = ["entity_no", *FEATURES, "sys_eff_from"]


def _key(v):
    # Version order: greatest first, nulls lowest.
    return tuple((x is not None, x if x is not None else 0) for x in v)


def _newest(rows, order):
    best = {}
    for r in rows:
        k = r["entity_no"]
        if k is None or r["sys_eff_from"] is None:
            continue
        if k not in best or _key([r[c] for c in order]) > _key([best[k][c] for c in order]):
            best[k] = r
    return best


def _micros(t):
    return None if t is None else round(t.timestamp() * 1e6)


def test_served_values(spark, odd):
    online = {r["entity_no"]: r for r in pq.read_table(f"{odd}/online_rows.parquet").to_pylist()}
    history = {}
    for r in pq.read_table(f"{odd}/person_history.parquet").to_pylist():
        if r["entity_no"] is not None and r["sys_eff_from"] is not None:
            history.setdefault(r["entity_no"], []).append(r)
    want_on, want_hi = {}, {}
    order = ["sys_eff_from", "created_at", *FEATURES]
    for r in pq.read_table(f"{odd}/feature_requests.parquet").to_pylist():
        _, servable, feats, keys, at = check_request(r["endpoint"], r["body"])
        if not servable:
            continue
        for i, k in enumerate(keys):
            if r["endpoint"] == "get-online-features":
                src = online.get(k)
            else:
                cands = [h for h in history.get(k, []) if at - timedelta(days=1) <= h["sys_eff_from"] <= at]
                src = max(cands, key=lambda h: _key([h[c] for c in order])) if cands else None
            vals = tuple(None if src is None or f"person:{f}" not in feats else
                         (_micros(src[f]) if f in ("date_of_birth", "sys_eff_to") else src[f]) for f in FEATURES)
            (want_on if r["endpoint"] == "get-online-features" else want_hi)[(r["request_id"], i, k)] = vals
    got_on = {(r["request_id"], r["pos"], r["entity_no"]): (r["title"], r["firstname"], r["surname"],
              _micros(r["date_of_birth"]), _micros(r["sys_eff_to"]))
              for r in requests.serve_online_requests(spark, odd).collect()}
    got_hi = {(r["request_id"], r["pos"], r["entity_no"]): (r["title"], r["firstname"], r["surname"],
              _micros(r["date_of_birth"]), _micros(r["sys_eff_to"]))
              for r in requests.serve_historical_requests(spark, odd).collect()}
    assert got_on == want_on
    assert got_hi == want_hi


def test_online_state_after_both_inlets(spark, odd):
    rows = pq.read_table(f"{odd}/online_rows.parquet").select(VIEW_COLUMNS).to_pylist()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    as_time = {c: (lambda s: None if s is None else epoch + timedelta(seconds=s)) for c in
               ("date_of_birth", "sys_eff_to", "sys_eff_from")}

    def payload_rows(df):
        for i in range(len(df["entity_no"])):
            row = {c: df[c][i] for c in VIEW_COLUMNS}
            for c, f in as_time.items():
                row[c] = f(row[c])
            yield row

    for r in pq.read_table(f"{odd}/topic_records.parquet").to_pylist():
        if check_value(r["value"])[0] is None:
            rows.extend(payload_rows(parse_text(r["value"].decode())))
    for r in pq.read_table(f"{odd}/push_requests.parquet").to_pylist():
        reason, direction, df = check_envelope(r["body"], {"person_push", "legacy_push"})
        if reason is None and direction in ("online", "online_and_offline") and \
                json.loads(r["body"])["push_source_name"] == "person_push":
            rows.extend(payload_rows(df))
    want = {k: tuple(_micros(v[c]) if c in as_time else v[c] for c in VIEW_COLUMNS)
            for k, v in _newest(rows, ["sys_eff_from", *FEATURES]).items()}
    got = {r["entity_no"]: tuple(_micros(r[c]) if c in as_time else r[c] for c in VIEW_COLUMNS)
           for r in push.online_state_all_inlets(spark, odd).collect()}
    assert got == want


def test_training_set_with_pushes(spark, odd):
    pushed = push.push_offline_rows(spark, odd).where("view_name = 'person'").drop("view_name").toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("pushed", pushed)
    con.execute(f"CREATE VIEW history AS SELECT {', '.join(VIEW_COLUMNS)}, created_at "
                f"FROM read_parquet('{odd}/person_history.parquet') UNION ALL "
                "SELECT entity_no, title, firstname, surname, date_of_birth::TIMESTAMPTZ, sys_eff_to::TIMESTAMPTZ, "
                "sys_eff_from::TIMESTAMPTZ, NULL::TIMESTAMPTZ FROM pushed")
    con.execute(f"CREATE VIEW entity_rows AS SELECT * FROM read_parquet('{odd}/entity_rows.parquet')")
    sql = """
    WITH m AS (
      SELECT r.row_id, p.title, p.firstname, p.surname, p.date_of_birth, p.sys_eff_to, p.sys_eff_from,
             row_number() OVER (PARTITION BY r.row_id ORDER BY p.sys_eff_from DESC, p.created_at DESC NULLS LAST,
               p.title DESC NULLS LAST, p.firstname DESC NULLS LAST, p.surname DESC NULLS LAST,
               p.date_of_birth DESC NULLS LAST, p.sys_eff_to DESC NULLS LAST) AS rn
      FROM entity_rows r JOIN history p ON p.entity_no = r.entity_no
       AND p.sys_eff_from BETWEEN r.sys_eff_from - INTERVAL 1 DAY AND r.sys_eff_from)
    SELECT r.row_id, m.title, m.firstname, m.surname, m.date_of_birth, m.sys_eff_to, m.sys_eff_from AS feature_ts
    FROM entity_rows r LEFT JOIN m ON m.row_id = r.row_id AND m.rn = 1
    """
    from timecask.plans import training
    assert_same_rows(training.historical_training_set_with_pushes(spark, odd), con.execute(sql).df())


def test_push_ingest_online_tables(spark, odd):
    views = pq.read_table(f"{odd}/feature_views.parquet").to_pylist()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    times = ("date_of_birth", "sys_eff_to", "sys_eff_from")
    per_view = {v["view_name"]: [] for v in views if v["online"]}
    per_view["person"] = pq.read_table(f"{odd}/online_rows.parquet").select(VIEW_COLUMNS).to_pylist()
    for r in pq.read_table(f"{odd}/push_requests.parquet").to_pylist():
        reason, direction, df = check_envelope(r["body"], {v["push_source_name"] for v in views})
        if reason is not None or direction not in ("online", "online_and_offline"):
            continue
        src = json.loads(r["body"])["push_source_name"]
        for v in views:
            if v["online"] and v["push_source_name"] == src:
                for i in range(len(df["entity_no"])):
                    row = {c: df[c][i] for c in VIEW_COLUMNS}
                    for c in times:
                        row[c] = None if row[c] is None else epoch + timedelta(seconds=row[c])
                    per_view[v["view_name"]].append(row)
    want = {(name, k): tuple(_micros(v[c]) if c in times else v[c] for c in VIEW_COLUMNS)
            for name, rows in per_view.items() for k, v in _newest(rows, ["sys_eff_from", *FEATURES]).items()}
    got = {(r["view_name"], r["entity_no"]): tuple(_micros(r[c]) if c in times else r[c] for c in VIEW_COLUMNS)
           for r in push.push_request_ingest(spark, odd).collect()}
    assert got == want



def test_online_compaction(spark, odd):
    from timecask.plans import online
    rows = pq.read_table(f"{odd}/online_rows.parquet").select(VIEW_COLUMNS).to_pylist()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    times = ("date_of_birth", "sys_eff_to", "sys_eff_from")
    for r in pq.read_table(f"{odd}/topic_records.parquet").to_pylist():
        if check_value(r["value"])[0] is None:
            df = parse_text(r["value"].decode())
            for i in range(len(df["entity_no"])):
                row = {c: df[c][i] for c in VIEW_COLUMNS}
                for c in times:
                    row[c] = None if row[c] is None else epoch + timedelta(seconds=row[c])
                rows.append(row)
    want = {k: tuple(_micros(v[c]) if c in times else v[c] for c in VIEW_COLUMNS)
            for k, v in _newest(rows, ["sys_eff_from", *FEATURES]).items()}
    got = {r["entity_no"]: tuple(_micros(r[c]) if c in times else r[c] for c in VIEW_COLUMNS)
           for r in online.online_compaction(spark, odd).collect()}
    assert got == want


def test_approximations_within_stated_error(spark, odd):
    from timecask.plans import online
    exact = {}
    for r in pq.read_table(f"{odd}/topic_records.parquet").to_pylist():
        if check_value(r["value"])[0] is None:
            day = r["timestamp"].astimezone(timezone.utc).date()
            exact.setdefault(day, set()).update(parse_text(r["value"].decode())["entity_no"])
    got = {r["day"]: r["approx_entities"] for r in topic.approx_entities_per_day(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(exact[d])) <= 0.05 * len(exact[d]) for d in exact)

    now = datetime(2025, 12, 31, 12, tzinfo=timezone.utc)
    ages = sorted((now - r["sys_eff_from"]).total_seconds() / 86400
                  for r in pq.read_table(f"{odd}/online_rows.parquet").to_pylist())
    n = len(ages)
    for r in online.approx_feature_age_quantiles(spark, odd).collect():
        lo = ages[max(0, int((r["q"] - 0.01) * n) - 1)]
        hi = ages[min(n - 1, int((r["q"] + 0.01) * n))]
        exact_q = ages[min(n - 1, int(r["q"] * n))]
        assert lo <= r["age_days"] <= hi or abs(r["age_days"] - exact_q) <= 0.05 * abs(exact_q)
