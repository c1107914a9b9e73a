"""Ad-spend flattening against a plain-Python walk of the JSON, and the added reports
against brute-force sums."""

from __future__ import annotations

import collections
import decimal
import itertools
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import SCALES
from landfall.plans import readership, receivables
from landfall.schemas import TRANSACTION_COLUMNS
from landfall.tables import table

CAMPAIGN = ("eid", "name", "createdDate", "startDate", "endDate", "status", "updatedDate", "channel", "currency")
AD = ("eid", "name", "destinationURL", "createdDate", "updatedDate", "status", "campaignType")
METRICS = ("impressions", "clicks", "cost", "conversions")


def _walk(payload: str, active_only: bool):
    data = json.loads(payload, parse_float=decimal.Decimal)
    camps = (((data.get("data") or {}).get("advertisable") or {}).get("byEID") or {}).get("campaigns") or []
    for c in camps:
        for g in c.get("adgroups") or []:
            ads_ = [a for a in (g.get("ads") or []) if not active_only or a.get("status") == "ACTIVE"]
            if not ads_:
                yield [c.get(k) for k in CAMPAIGN] + [None] * (len(AD) + len(METRICS))
            for a in ads_:
                days = ((a.get("metrics") or {}).get("byDate")) or []
                if not days:
                    yield [c.get(k) for k in CAMPAIGN] + [a.get(k) for k in AD] + [None] * len(METRICS)
                for m in days:
                    yield [c.get(k) for k in CAMPAIGN] + [a.get(k) for k in AD] + [m.get(k) for k in METRICS]


def _expected(spark, folder, active_only):
    pdf = table(spark, folder, "ad_report_days").toPandas()
    ok = pdf[(pdf.http_status == 200) & pdf.payload.notna()].sort_values(["fetched_at", "report_id"], ascending=False)
    chosen = ok.drop_duplicates(["advertisable_eid", "snapshot_date"])
    out = []
    for r in chosen.itertuples():
        for vals in _walk(r.payload, active_only):
            cost = vals[-2]
            vals[-2] = None if cost is None else decimal.Decimal(cost).quantize(decimal.Decimal("0.000001"))
            out.append((r.advertisable_eid, str(r.snapshot_date), *vals))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_history_daily_changes_equal_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    hist = receivables.action_backfill_history(table(spark, folder, "action_extract_raw")).select("valid_from", "valid_to").toPandas()
    days = sorted(set(hist.valid_from.dt.date) | set(hist.valid_to.dropna().dt.date))
    want = []
    for d in days:
        opened = int((hist.valid_from.dt.date == d).sum())
        closed = int((hist.valid_to.dt.date == d).sum())
        end = pd.Timestamp(d) + pd.Timedelta(days=1)
        still = int(((hist.valid_from < end) & (hist.valid_to.isna() | (hist.valid_to >= end))).sum())
        want.append((d, opened, closed, still))
    got = [tuple(r) for r in receivables.history_daily_changes(spark, folder).orderBy("change_date").collect()]
    assert got == want
    assert receivables.history_daily_changes(spark, folder).where(F.col("open_versions") < 0).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_item_status_periods_join_neighbouring_versions(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    status = TRANSACTION_COLUMNS.index("status_code")
    versions = sorted(
        (r["item_technical_number"], r["valid_from"], r["valid_to"], r["fields"][status])
        for r in receivables.transactions_history_backfill(spark, folder).select("item_technical_number", "valid_from", "valid_to", "fields").collect()
    )
    expected = []
    for (item, code), run in itertools.groupby(versions, key=lambda v: (v[0], v[3])):
        run = list(run)
        start, end = run[0][1], run[-1][2]
        expected.append((item, start, end, code, len(run), None if end is None else (end - start).days))
    assert expected
    assert sorted(map(tuple, receivables.item_status_periods(spark, folder).collect()), key=lambda r: r[:2]) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_reads_by_firm_count_every_deduplicated_event(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    events = readership.readership_csv_dedup(spark, folder).select("customer_number", "contributor_provided_id", "transaction_date").collect()
    expected = collections.Counter((e[0], e[1], None if e[2] is None else e[2].date()) for e in events)
    assert {tuple(r)[:3]: r["reads"] for r in readership.readership_events_by_firm(spark, folder).collect()} == expected
