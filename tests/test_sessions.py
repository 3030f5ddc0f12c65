"""Sessions, cart balance and audience labels against a plain fold."""

import datetime as dt
import random

import pytest

from shoplens.operators import audiences, sessions

from tests import events as E
from tests.fold import fold, labels

# One user's events per case and the labels expected at each logout
# ("none" when a logout emits nothing).
CASES = [
    ("I O", ["none"]),
    ("I A O", ["R1"]),
    ("A R O", ["none"]),
    ("R A O", ["R1"]),
    ("A A P100 O", ["none"]),
    ("A P100 A O", ["R1"]),
    ("A F2000 O", ["R1"]),
    ("A O O", ["R1", "none"]),
    ("P10 O P10 O P10 O O", ["none", "none", "R2", "R2"]),
    ("P P P O", ["R2"]),
    ("P1500 O", ["none"]),
    ("P1500.01 O O", ["R3", "none"]),
    ("P800 P800 O", ["none"]),
    ("E E E V V O", ["R4 R5"]),
    ("E V O", ["none"]),
    ("S O", ["R4"]),
    ("V V V V O", ["none"]),
    ("V V V V V A R O", ["none"]),
    ("V V V I V V O", ["R5"]),
    ("P10 P10 P2000 E A O", ["R1 R2 R3 R4"]),
    ("A E E", []),
]
CODE = dict(zip(["R1", "R2", "R3", "R4", "R5"],
                ["ALTA_INTENCION_COMPRA / ABANDONO_CARRITO", "CLIENTE_FRECUENTE",
                 "CLIENTE_PREMIUM", "INTERESADO_TECNOLOGIA", "RIESGO_ABANDONO"]))


def expected_labels(codes):
    return [[] if c == "none" else [CODE[x] for x in c.split()] for c in codes]


def features_of(spark, rows, **scan_args):
    scan = sessions.scan_user_events(
        E.frame(spark, rows).select("seq", "user_id", "ts", "event", "product", "category",
                                    "price", "event_time", "agent_type"), **scan_args)
    return scan, sessions.session_features(sessions.session_summaries(scan))


def test_classifier_cases(spark):
    rows, expect = [], {}
    for i, (text, codes) in enumerate(CASES):
        user = f"U{i:02d}"
        evs = E.parse_case(text)
        rows += E.rows_for(user, evs, start_seq=1000 * i + 1)
        logout_seqs = [1000 * i + 1 + j for j, e in enumerate(evs) if e["event"] == "LOGOUT"]
        assert len(logout_seqs) == len(codes), text
        expect[user] = expected_labels(codes)
    _, feats = features_of(spark, rows)
    got_rows = (feats.withColumn("labels", audiences.matched_labels(audiences.audience_rules()))
                .select("user_id", "seq", "labels").collect())
    got = {}
    for r in sorted(got_rows, key=lambda r: r.seq):
        got.setdefault(r.user_id, []).append(list(r.labels))
    for user, exp in expect.items():
        assert got.get(user, []) == exp, (user, got.get(user), exp)


def test_classify_skips_unlabelled_and_open_sessions(spark):
    rows = E.rows_for("U1", E.parse_case("I O A O A E E"))
    _, feats = features_of(spark, rows)
    out = audiences.classify_audiences(feats).collect()
    assert [r.audiencias for r in out] == [CODE["R1"]]


def random_history(rng, n):
    kinds = ["LOGIN", "LOGOUT", "VIEW_PRODUCT", "SEARCH", "ADD_CART", "REMOVE_CART",
             "PURCHASE", "PAYMENT_FAILED", "Purchase", "PAGE_PING"]
    weights = [1, 2, 4, 3, 4, 3, 2, 1, 1, 1]
    out = []
    for _ in range(n):
        ev = rng.choices(kinds, weights)[0]
        cat = rng.choice(["Electronics", "Furniture", "electronics", None])
        price = rng.choice([None, 10.0, 1500.0, 1500.5, 2000.0])
        out.append(dict(event=ev, category=cat, price=price))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scan_matches_fold_across_buckets(spark, seed):
    """A tiny row limit cuts every user into many buckets, so sessions and
    cart segments span buckets and the carried offsets and minima are
    exercised; equal times tie on seq."""
    rng = random.Random(seed)
    rows, expected_rows, expected_logouts = [], {}, {}
    seq = 1
    for u in range(6):
        user = f"R{u}"
        evs = random_history(rng, rng.randint(1, 120))
        times, t = [], E.BASE
        for _ in evs:
            t = t + dt.timedelta(seconds=rng.choice([0, 0, 1, 2, 5]))
            times.append(t)
        seqs = list(range(seq, seq + len(evs)))
        seq += len(evs) + 10
        for e, s in zip(evs, seqs):
            e["seq"] = s
        rows += E.rows_for(user, evs, seqs=seqs, times=times)
        per_event, logouts, _ = fold(evs)
        expected_rows.update({r["seq"]: r for r in per_event})
        expected_logouts.update({f["seq"]: f for f in logouts})
    # A landing replay: repeat some rows with the same seq.
    rows += rows[:7]
    scan, feats = features_of(spark, rows, max_rows_per_task=7)
    got = {r.seq: r for r in scan.collect()}
    assert set(got) == set(expected_rows)
    for s, exp in expected_rows.items():
        g = got[s]
        assert (g.session_no, g.open_cart, g.lifetime_purchases) == (
            exp["session_no"], exp["open_cart"], exp["lifetime_purchases"]), (s, g, exp)
    got_f = {r.seq: r for r in feats.collect()}
    assert set(got_f) == set(expected_logouts)
    for s, exp in expected_logouts.items():
        g = got_f[s]
        for k in ("views", "tech_views", "cart_adds", "open_cart", "lifetime_purchases"):
            assert getattr(g, k) == exp[k], (s, k)
        assert g.max_purchase == pytest.approx(exp["max_purchase"])


def test_scan_resumes_from_saved_state(spark):
    """Classifying the second half from the state after the first half gives
    the same logouts as classifying everything at once (arrival order)."""
    rng = random.Random(7)
    evs = random_history(rng, 200)
    for i, e in enumerate(evs):
        e["seq"] = i + 1
    rows = E.rows_for("S1", evs)
    cut = 90
    _, logouts, state = fold(evs[:cut])
    saved = spark.createDataFrame(
        [("S1", state["views"], state["tech_views"], state["cart_adds"], state["open_cart"],
          float(state["max_purchase"]), state["lifetime_purchases"])],
        "user_id string, views long, tech_views long, cart_adds long, open_cart long, "
        "max_purchase double, lifetime_purchases long")
    later = E.frame(spark, rows[cut:]).select("seq", "user_id", "ts", "event", "product",
                                              "category", "price", "event_time", "agent_type")
    scan = sessions.scan_user_events(later, order=sessions.ARRIVAL_ORDER, max_rows_per_task=9,
                                     initial_state=saved)
    feats = sessions.session_features(sessions.session_summaries(scan, initial_state=saved))
    _, all_logouts, _ = fold(evs)
    expected = {f["seq"]: labels(f) for f in all_logouts if f["seq"] > cut}
    got = {r.seq: list(r.labels) for r in feats.withColumn(
        "labels", audiences.matched_labels(audiences.audience_rules())).collect()}
    assert got == expected


def test_split_heavy_users_on_real_history(spark, small_dir):
    """With a 500-row limit the crawler and other busy shoppers are cut into
    many buckets; sessions, carts and labels must not change."""
    from shoplens.plans.audiences import session_events
    from shoplens.plans.audiences_sql import CART_BALANCE_SQL, CLASSIFY_AUDIENCES_SQL
    from tests.compare import assert_same_rows
    scan = sessions.scan_user_events(session_events(spark, small_dir), max_rows_per_task=500)
    assert_same_rows(sessions.cart_balance(scan), CART_BALANCE_SQL, small_dir)
    feats = sessions.session_features(sessions.session_summaries(scan))
    assert_same_rows(audiences.classify_audiences(feats), CLASSIFY_AUDIENCES_SQL, small_dir)


def test_buckets_stay_even_with_an_outlying_time(spark, small_dir):
    """One event far in the future must not put a busy shopper's history into one bucket."""
    import datetime as dt

    from pyspark.sql import functions as F

    from shoplens.plans.audiences import session_events
    ev = session_events(spark, small_dir)
    busiest = ev.groupBy("user_id").count().orderBy(F.desc("count")).first()
    own = ev.filter(F.col("user_id") == busiest["user_id"])
    late = own.limit(1).withColumn("ts", F.lit(dt.datetime(2099, 1, 1)))
    limit = 500
    split = sessions.split_by_rows(own.union(late), ("ts", "seq"), -(-busiest["count"] // limit))
    assert split.groupBy("bucket").count().agg(F.max("count")).first()[0] < 2 * limit


def test_split_heavy_users_in_arrival_order(spark, small_dir):
    from shoplens.plans.reports import arrival_events
    from shoplens.plans.reports_sql import USER_STATE_SNAPSHOT_SQL
    from tests.compare import assert_same_rows
    ev = arrival_events(spark, small_dir).drop("arrival_ts")
    scan = sessions.scan_user_events(ev, order=sessions.ARRIVAL_ORDER, max_rows_per_task=300)
    state = sessions.user_state(sessions.session_summaries(scan))
    assert_same_rows(state, USER_STATE_SNAPSHOT_SQL, small_dir)


def test_merge_events_keeps_both_feeds(spark):
    from shoplens.operators.events import merge_events
    user_feed = E.frame(spark, E.rows_for("M1", E.parse_case("I A O")))
    checkout = E.frame(spark, E.rows_for("M1", E.parse_case("P10"), start_seq=10))
    merged = merge_events(user_feed, checkout, checkout)
    assert merged.count() == 5
