"""A plain, row-at-a-time fold of one user's events: the definition the
Spark jobs are checked against."""

from __future__ import annotations

LABELS = ["ALTA_INTENCION_COMPRA / ABANDONO_CARRITO", "CLIENTE_FRECUENTE", "CLIENTE_PREMIUM",
          "INTERESADO_TECNOLOGIA", "RIESGO_ABANDONO"]


def fold(events, state=None):
    """``events``: dicts with event, category, price, seq in order.

    Returns (per-event rows, logout features, final state)."""
    s = dict(views=0, tech_views=0, cart_adds=0, open_cart=0, max_purchase=0.0,
             lifetime_purchases=0)
    if state:
        s.update(state)
    session = 0
    rows, logouts = [], []
    for e in events:
        ev = e["event"]
        if ev in ("VIEW_PRODUCT", "SEARCH"):
            s["views"] += 1
            if e.get("category") == "Electronics":
                s["tech_views"] += 1
        elif ev == "ADD_CART":
            s["cart_adds"] += 1
            s["open_cart"] += 1
        elif ev == "REMOVE_CART":
            s["open_cart"] = max(0, s["open_cart"] - 1)
        elif ev == "PURCHASE":
            s["lifetime_purchases"] += 1
            s["open_cart"] = 0
            if e.get("price") is not None:
                s["max_purchase"] = max(s["max_purchase"], e["price"])
        rows.append(dict(seq=e["seq"], session_no=session, open_cart=s["open_cart"],
                         lifetime_purchases=s["lifetime_purchases"]))
        if ev == "LOGOUT":
            logouts.append(dict(seq=e["seq"], session_no=session, **s))
            session += 1
            s.update(views=0, tech_views=0, cart_adds=0, open_cart=0, max_purchase=0.0)
    return rows, logouts, s


def labels(f) -> list[str]:
    out = []
    if f["cart_adds"] > 0 and f["open_cart"] > 0:
        out.append(LABELS[0])
    if f["lifetime_purchases"] >= 3:
        out.append(LABELS[1])
    if f["max_purchase"] > 1500.0:
        out.append(LABELS[2])
    if f["views"] > 0 and f["tech_views"] / f["views"] >= 0.6:
        out.append(LABELS[3])
    if f["views"] >= 5 and f["cart_adds"] == 0:
        out.append(LABELS[4])
    return out
