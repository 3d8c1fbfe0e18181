"""Results holding JSON text, compared as parsed JSON with plain-Python versions."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shoptide.plans import analytics, events, outbox, storage, streams

FOLDERS = ["sf0.01", "odd"]


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _expected_routes(base, pending_only):
    out = {}
    for r in _rows(base, "outbox"):
        if pending_only and r["processed"] is not False:
            continue
        try:
            payload = json.loads(r["payload"])
        except ValueError:
            payload = None
        if isinstance(payload, dict):
            value = {"eventType": r["event_type"], **payload}
        else:
            value = None
        out[r["id"]] = (r["aggregate_type"].lower() + ".events", r["aggregate_id"], value)
    return out


def _as_routes(rows):
    return {r.id: (r.topic, r.key, None if r.value is None else json.loads(r.value)) for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_outbox(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert _as_routes(outbox.route_outbox(spark, base).collect()) == _expected_routes(base, False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_relay_batch_and_stream_relay(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    expected = _expected_routes(base, True)
    sent = outbox.relay_outbox_batch(spark, base).collect()
    assert _as_routes(sent) == expected
    assert {r.event_time for r in sent} <= {"2024-03-31T12:30:00.000Z"}
    assert _as_routes(streams.stream_relay_outbox(spark, base).collect()) == expected


def _epoch(t):
    return None if t is None else int(t.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_messages_carry_the_facts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    facts = events.events_to_facts(spark, base).collect()
    expected = sorted(
        json.dumps(
            {
                "order_id": f.order_id, "user_id": f.user_id, "user_email": f.user_email,
                "order_date": _epoch(f.order_date), "total_amount": float(f.total_amount),
                "items_count": f.items_count, "status": f.status, "payment_method": f.payment_method,
                "payment_status": f.payment_status, "version": f.version, "event_type": f.event_type,
                "deleted_at": _epoch(f.deleted_at), "is_deleted": f.is_deleted,
            },
            sort_keys=True,
        )
        for f in facts
    )
    msgs = events.publish_fact_messages(spark, base).collect()
    assert {m.topic for m in msgs} == {"orders_analytics"}
    got = sorted(json.dumps(json.loads(m.value, parse_float=float), sort_keys=True) for m in msgs)
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_lines_are_the_log_rows(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)

    def norm(v):
        if isinstance(v, dt.datetime):
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
        if isinstance(v, Decimal):
            return float(v)
        return v

    expected = sorted(json.dumps({k: norm(v) for k, v in r.items()}, sort_keys=True) for r in _rows(base, "orders_analytics"))
    got = []
    for line in storage.export_fact_log_jsonl(spark, base).collect():
        obj = json.loads(line.line)
        for k in ("order_date", "created_at", "deleted_at"):
            if obj[k] is not None:
                obj[k] = dt.datetime.fromisoformat(obj[k].replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
        got.append(json.dumps(obj, sort_keys=True))
    assert sorted(got) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketched_customers_within_five_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    exact = {r.order_date: r.unique_customers for r in analytics.daily_sales_net(spark, base).collect()}
    est = {r.order_date: r.unique_customers_est for r in analytics.daily_customers_approx(spark, base).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
