"""Builders of small event tables for tests.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from shoplens import schema

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Shorthand of the classifier cases: I login, O logout, V furniture view,
# E electronics view, S electronics search, A add, R remove, P purchase and
# F failed payment; a number after P or F is the price.
CODES = {"I": ("LOGIN", None), "O": ("LOGOUT", None), "V": ("VIEW_PRODUCT", "Furniture"),
         "E": ("VIEW_PRODUCT", "Electronics"), "S": ("SEARCH", "Electronics"),
         "A": ("ADD_CART", "Furniture"), "R": ("REMOVE_CART", "Furniture"),
         "P": ("PURCHASE", "Furniture"), "F": ("PAYMENT_FAILED", "Furniture")}


def parse_case(text: str):
    out = []
    for tok in text.split():
        event, category = CODES[tok[0]]
        price = float(tok[1:]) if len(tok) > 1 else None
        out.append(dict(event=event, category=category, price=price))
    return out


def rows_for(user: str, events, start_seq: int = 1, step_seconds: float = 1.0,
             start: dt.datetime = BASE, seqs=None, times=None):
    rows = []
    for i, e in enumerate(events):
        seq = seqs[i] if seqs else start_seq + i
        ts = times[i] if times else start + dt.timedelta(seconds=step_seconds * i)
        product = None if e["event"] in ("LOGIN", "LOGOUT") else "Thing"
        rows.append((seq, schema.USER_ACTIVITY_TOPIC, ts, e["event"], product,
                     e.get("category"), "Lima", e.get("price"),
                     ts.strftime("%Y-%m-%dT%H:%M:%S"), ts, user, "RETAIL_CO", "AG",
                     "TESTER"))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, schema.SHOP_EVENTS)
