"""Plain-Python, one-request-at-a-time versions of the sale batch rules,
used to check the Spark operators on small tables."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
DIGITS = re.compile(r"[0-9]+")
PAYMENT_TYPES = ("cash", "bank_transfer", "credit", "cheque")
STATUSES = ("paid", "pending", "partial")
CHANNELS = ("referral", "phone", "website", "whatsapp", "in_person", "existing_customer")
CENT = Decimal("0.01")


def clean(text):
    if text is None:
        return None
    text = text.strip(" \t\n\r\f\v")
    return text or None


def number(text, precision, scale=2):
    text = clean(text)
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = Decimal(text).quantize(CENT)
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def ident(text):
    text = clean(text)
    if text is None or not DIGITS.fullmatch(text):
        return None
    value = int(text)
    return value if 0 < value < 2 ** 63 else None


def enum(text, domain):
    text = clean(text)
    if text is None:
        return None
    return next((v for v in domain if v.lower() == text.lower()), None)


def cents(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def parse_form(req, customers, products, agents):
    f = {
        "customer_id": ident(req["customer_id"]), "product_id": ident(req["product_id"]),
        "quantity": number(req["quantity"], 10), "price_per_unit": number(req["price_per_unit"], 10),
        "payment_type": enum(req["payment_type"], PAYMENT_TYPES),
        "payment_status": enum(req["payment_status"], STATUSES),
        "sales_channel": enum(req["sales_channel"], CHANNELS),
        "sales_agent_id": ident(req["sales_agent_id"]), "notes": clean(req["notes"]),
    }
    rate = number(req["tax_rate"], 5)
    errors = set()
    if f["customer_id"] is None or f["customer_id"] not in customers:
        errors.add("customer_id")
    if f["product_id"] is None or f["product_id"] not in products:
        errors.add("product_id")
    if f["sales_agent_id"] is None or f["sales_agent_id"] not in agents:
        errors.add("sales_agent_id")
    for name in ("quantity", "price_per_unit"):
        if f[name] is None or f[name] == 0:
            errors.add(name)
    if clean(req["tax_rate"]) is not None and rate is None:
        errors.add("tax_rate")
    for name in ("payment_type", "payment_status", "sales_channel"):
        if f[name] is None:
            errors.add(name)
    f["tax_rate"] = rate if rate is not None else Decimal("0.00")
    if not errors:
        sub = f["quantity"] * f["price_per_unit"]
        tax = sub * f["tax_rate"] / 100
        f.update(subtotal=cents(sub), tax_amount=cents(tax), total_price=cents(sub + tax))
        if any(abs(f[a]) >= Decimal(10) ** 10 for a in ("subtotal", "tax_amount", "total_price")):
            errors.add("total_price")
    return f, sorted(errors)


def apply_batch(sales: dict, requests: list[dict], customers, products, agents, high_water: int, now):
    """Sequential application; returns (final rows by id with 'present', statuses by seq)."""
    state = {k: dict(v) for k, v in sales.items()}
    live = set(state)
    touched = {}
    statuses = {}
    for req in sorted(requests, key=lambda r: r["seq"]):
        action, seq = req["action"], req["seq"]
        sale_id = ident(req["sale_id"])
        if action == "add":
            f, errors = parse_form(req, customers, products, agents)
            if errors:
                statuses[seq] = "invalid"
                continue
            new_id = high_water + seq
            row = {k: f[k] for k in ("customer_id", "product_id", "quantity", "price_per_unit", "subtotal",
                                     "tax_rate", "tax_amount", "total_price", "payment_type", "payment_status",
                                     "sales_channel", "sales_agent_id", "notes")}
            row.update(id=new_id, created_at=now, updated_at=now)
            state[new_id] = row
            touched[new_id] = True
            statuses[seq] = "applied"
        elif action == "amend":
            f, errors = parse_form(req, customers, products, agents)
            if sale_id is None:
                errors = sorted(set(errors) | {"sale_id"})
            if errors:
                statuses[seq] = "invalid"
            elif sale_id not in live or sale_id not in sales:
                statuses[seq] = "not_found"
            else:
                row = state[sale_id]
                for k in ("customer_id", "product_id", "quantity", "price_per_unit", "subtotal", "tax_rate",
                          "tax_amount", "total_price", "payment_type", "payment_status", "sales_channel",
                          "sales_agent_id", "notes"):
                    row[k] = f[k]
                row["updated_at"] = now
                touched[sale_id] = True
                statuses[seq] = "applied"
        elif action == "status":
            new_status = enum(req["payment_status"], STATUSES)
            if sale_id is None or new_status is None:
                statuses[seq] = "invalid"
            elif sale_id not in live or sale_id not in sales:
                statuses[seq] = "not_found"
            else:
                state[sale_id]["payment_status"] = new_status
                state[sale_id]["updated_at"] = now
                touched[sale_id] = True
                statuses[seq] = "applied"
        elif action == "delete":
            if sale_id is None:
                statuses[seq] = "invalid"
            elif sale_id not in live or sale_id not in sales:
                statuses[seq] = "not_found"
            else:
                live.discard(sale_id)
                touched[sale_id] = False
                statuses[seq] = "applied"
        else:
            statuses[seq] = "invalid"
    rows = {}
    for sid in touched:
        row = dict(state[sid])
        row["present"] = sid in live or sid not in sales
        rows[sid] = row
    return rows, statuses
