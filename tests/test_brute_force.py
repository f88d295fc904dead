"""Queries without reference SQL, compared with plain-Python versions over whole tables."""

import json
import math
from urllib.parse import unquote_plus

import pandas as pd
import pytest

from lakegate.plans import event_jobs as EJ


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _is_integer(x):
    return (isinstance(x, int) and not isinstance(x, bool)) or (isinstance(x, float) and x.is_integer())


def _check(obj, name, ok, minimum, prefix, out):
    if name not in obj:
        out.add(f"{prefix}_missing")
    elif not ok(obj[name]):
        out.add(f"{prefix}_type")
    elif minimum is not None and obj[name] < minimum:
        out.add(f"{prefix}_min")


def order_codes(body):
    if body is None:
        return ["invalid_json"]
    try:
        v = json.loads(body)
    except ValueError:
        return ["invalid_json"]
    if not isinstance(v, dict):
        return ["invalid_json"]
    out = set()
    if "items" not in v:
        out.add("items_missing")
    elif not isinstance(v["items"], list):
        out.add("items_type")
    else:
        for e in v["items"]:
            if not isinstance(e, dict):
                out.add("item_type")
                continue
            _check(e, "productId", lambda x: isinstance(x, str), None, "productId", out)
            _check(e, "quantity", _is_integer, 1, "quantity", out)
            _check(e, "price", _is_number, 0, "price", out)
    _check(v, "totalAmount", _is_number, 0, "totalAmount", out)
    if "shippingAddress" in v:
        sa = v["shippingAddress"]
        if not isinstance(sa, dict):
            out.add("shippingAddress_type")
        elif any(f in sa and not isinstance(sa[f], str) for f in ("street", "city", "state", "zipCode")):
            out.add("address_field_type")
    return sorted(out)


def test_order_validation_matches_python(spark, any_tables):
    orders = pd.read_parquet(f"{any_tables}/order_requests.parquet")
    want = {r: ",".join(order_codes(b)) for r, b in zip(orders.request_id, orders.body)}
    got = {r.request_id: r.violations for r in EJ.order_payload_validation(spark, any_tables).collect()}
    assert got == want
    assert all(r.valid == (r.violations == "") for r in EJ.order_payload_validation(spark, any_tables).collect())


def test_order_lines_and_daily_match_python(spark, any_tables):
    orders = pd.read_parquet(f"{any_tables}/order_requests.parquet")
    lines = []
    for r in orders.itertuples():
        if order_codes(r.body):
            continue
        v = json.loads(r.body)
        for i, e in enumerate(v["items"]):
            lines.append((r.request_id, i, e["productId"], int(e["quantity"]), float(e["price"]), float(v["totalAmount"]),
                          pd.Timestamp(r.received_at).tz_convert("UTC").date() if pd.Timestamp(r.received_at).tzinfo else pd.Timestamp(r.received_at).date()))
    got = sorted((r.request_id, r.line_no, r.product_id, r.quantity, round(r.price, 6), round(r.total_amount, 6))
                 for r in EJ.order_item_lines(spark, any_tables).collect())
    assert got == sorted((a, b, c, d, round(e, 6), round(f, 6)) for a, b, c, d, e, f, _ in lines)
    daily = {}
    for req, _i, prod, qty, price, _t, day in lines:
        d = daily.setdefault((prod, day), [set(), 0, 0.0])
        d[0].add(req)
        d[1] += qty
        d[2] += qty * price
    got_daily = {(r.product_id, r.day): (r.orders, r.units, r.revenue) for r in EJ.order_product_daily(spark, any_tables).collect()}
    assert set(got_daily) == set(daily)
    for k, (reqs, units, revenue) in daily.items():
        o, u, rev = got_daily[k]
        assert (o, u) == (len(reqs), units) and math.isclose(rev, revenue, rel_tol=1e-9, abs_tol=1e-9)


def test_fanout_matches_python(spark, any_tables):
    notes = pd.read_parquet(f"{any_tables}/object_notifications.parquet")
    meta = pd.read_parquet(f"{any_tables}/object_metadata.parquet").sort_values("fetched_at")
    latest = {}
    for r in meta.itertuples():
        latest[(r.bucket, r.object_key)] = dict(r.metadata) if r.metadata is not None else {}
    want = set()
    for r in notes.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        records = body.get("Records") if isinstance(body, dict) else None
        if not isinstance(records, list):
            continue
        for i, rec in enumerate(records):
            name = rec.get("eventName") or ""
            if not name.startswith("ObjectCreated:"):
                continue
            bucket = rec["s3"]["bucket"]["name"]
            raw = rec["s3"]["object"]["key"]
            key = unquote_plus(raw, errors="strict")
            attrs = {"bucket_name": bucket, "object_key": raw}
            attrs.update(latest.get((bucket, key), {}))
            if attrs.get("filter-by") == "this-filter-value":
                want.add((r.message_id, i, bucket, key, name, attrs.get("bucket_name"), attrs.get("object_key"),
                          attrs.get("owner"), len(attrs)))
    got = {tuple(x) for x in EJ.upload_fanout(spark, any_tables).collect()}
    assert got == want and want


def test_reminders_cover_every_trigger(spark, any_tables):
    bus = pd.read_parquet(f"{any_tables}/bus_events.parquet").drop_duplicates("id")
    sched = bus[bus.detail_type == "Scheduled Event"]
    audiences = {"employees": len(EJ.DEFAULT_EMPLOYEES), "clients": len(EJ.DEFAULT_CLIENTS)}
    want = {}
    for r in sched.itertuples():
        resources = list(r.resources) if r.resources is not None else []
        trigger = resources[0] if resources else None
        template = next((n for n, _a, _s in EJ.REMINDER_TEMPLATES if trigger is not None and n in trigger), None)
        aud = {n: a for n, a, _s in EJ.REMINDER_TEMPLATES}.get(template)
        weekday = pd.Timestamp(r.time).day_name()
        want[r.id] = (template, audiences[aud] if aud else 1, weekday)
    rows = EJ.reminder_notifications(spark, any_tables).collect()
    got = {}
    for r in rows:
        t = got.setdefault(r.event_id, [r.template, 0, r.weekday])
        t[1] += 1
        assert (r.status == "rendered") == (r.template is not None)
    assert {k: tuple(v) for k, v in got.items()} == want


def test_quality_observations_flags_values_outside_their_history(spark, tables):
    from lakegate.plans import quality_jobs as QJ

    rows = QJ.quality_observations(spark, tables).toPandas().sort_values(["metric", "run"])
    assert len(rows) > 0
    for _metric, g in rows.groupby("metric"):
        values = list(g.value)
        for i, r in enumerate(g.itertuples()):
            history = values[max(0, i - 7):i]
            assert r.history_runs == len(history)
            if len(history) >= 3:
                inside = r.expected_low <= r.value <= r.expected_high
                assert r.anomaly == (not inside)
                assert r.expected_low <= min(history) and r.expected_high >= max(history)
            else:
                assert not r.anomaly
