"""Plain-Python models that apply rows one at a time, used to check the set-based jobs."""

from __future__ import annotations

import pandas as pd


def _len(v):
    return 0 if v is None or (isinstance(v, float) and pd.isna(v)) else len(v)


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def referral_code(name, role_id, supplied):
    if supplied is not None:
        return supplied
    if role_id != 2 or name is None:
        return None
    parts = name.upper().split(" ")
    return parts[0][:3] + parts[-1][:2] + "1000"


def register_serial(users: pd.DataFrame, roles: pd.DataFrame) -> dict:
    """user_id -> (accepted, reason, code, wallet, bonus) applying sign-ups in order."""
    role_ids = set(roles["role_id"].dropna().astype(int))
    rows = [{k: _none(v) for k, v in r.items()} for r in users.to_dict("records")]
    rows.sort(key=lambda r: (r["created_at"], r["user_id"]))
    emails, phones, accepted_codes, out = set(), set(), {}, {}
    for r in rows:
        uid = int(r["user_id"])
        code = referral_code(r["name"], r["role_id"], r["referral_code"])
        reason = None
        if r["email"] is None or r["password"] is None:
            reason = "missing_field"
        elif _len(r["name"]) > 100 or _len(r["email"]) > 100 or _len(r["phone"]) > 15:
            reason = "too_long"
        elif r["role_id"] is not None and int(r["role_id"]) not in role_ids:
            reason = "unknown_role"
        elif r["email"].lower() in emails:
            reason = "duplicate_email"
        elif r["phone"] is not None and r["phone"].lower() in phones:
            reason = "duplicate_phone"
        elif r["referred_by"] is not None and int(r["referred_by"]) != uid \
                and int(r["referred_by"]) not in accepted_codes:
            reason = "unknown_referrer"
        ok = reason is None
        bonus = 0.0
        if ok:
            emails.add(r["email"].lower())
            if r["phone"] is not None:
                phones.add(r["phone"].lower())
            accepted_codes[uid] = code
            ref = r["referred_by"]
            if ref is not None:
                ref_code = accepted_codes.get(int(ref))
                if code is not None and ref_code is not None and code.lower() == ref_code.lower():
                    bonus = 50.0
        out[uid] = (ok, reason, code, ok and r["role_id"] == 2, bonus)
    return out


def _round_half_up(value):
    from decimal import ROUND_HALF_UP, Decimal
    return int(Decimal(value).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def settle_serial(payments, topups, bookings, users, wallets) -> dict:
    """payment_id -> (accepted, reason, rewarded_user), applying events one at a time."""
    from decimal import Decimal
    payments = payments.drop_duplicates("payment_id")
    topups = topups.drop_duplicates("topup_id")
    bookings = bookings.drop_duplicates("booking_id")
    owner = {int(b): (None if pd.isna(u) else int(u))
             for b, u in zip(bookings["booking_id"], bookings["user_id"])}
    referrer = {int(u): (None if pd.isna(r) else int(r))
                for u, r in zip(users["user_id"], users["referred_by"])}
    balance, has_wallet = {}, set()
    for wid, uid, amt in sorted(zip(wallets["wallet_id"], wallets["user_id"], wallets["amount"])):
        if pd.isna(uid) or int(uid) in has_wallet:
            continue
        has_wallet.add(int(uid))
        balance[int(uid)] = None if pd.isna(amt) else int(amt)
    events = []
    for r in topups.to_dict("records"):
        events.append((r["created_at"], 0, int(r["topup_id"]), "t", r))
    for r in payments.to_dict("records"):
        events.append((r["created_at"], 1, int(r["payment_id"]), "p", r))
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    confirmed = {}
    out = {}
    for _, _, eid, kind, r in events:
        amount = _none(r["amount"])
        amount = None if amount is None else Decimal(amount)
        if kind == "t":
            uid = _none(r["user_id"])
            if uid is not None and amount is not None and int(uid) in has_wallet:
                if balance[int(uid)] is not None:
                    balance[int(uid)] = _round_half_up(balance[int(uid)] + amount)
            continue
        bid = _none(r["booking_id"])
        if bid is None or int(bid) not in owner:
            out[eid] = (False, "unknown_booking", None)
            continue
        payer = owner[int(bid)]
        method = _none(r["payment_method"])
        is_wallet = method is not None and method.strip().upper() == "WALLET"
        bal = balance.get(payer) if payer in has_wallet else None
        if is_wallet and bal is not None and amount is not None and amount > bal:
            out[eid] = (False, "insufficient_balance", None)
            continue
        rewarded = None
        if payer is not None:
            confirmed.setdefault(payer, set()).add(int(bid))
            ref = referrer.get(payer)
            if ref is not None and len(confirmed[payer]) == 1:
                rewarded = ref
                if ref in has_wallet and balance[ref] is not None:
                    balance[ref] += 100
            if is_wallet and payer in has_wallet and balance[payer] is not None:
                balance[payer] = None if amount is None else _round_half_up(balance[payer] - amount)
        out[eid] = (True, None, rewarded)
    return out


def referral_walks(users: pd.DataFrame) -> dict:
    """user_id -> (root_id, depth, cycle, broken) by walking each chain one link at a time."""
    ref = {int(u): (None if pd.isna(r) else int(r)) for u, r in zip(users["user_id"], users["referred_by"])}
    out = {}
    for start in ref:
        cur, seen, depth = start, {start}, 0
        while True:
            nxt = ref[cur]
            if nxt is None:
                out[start] = (cur, depth, False, False)
                break
            if nxt not in ref:
                out[start] = (cur, depth, False, True)
                break
            if nxt in seen:
                out[start] = (cur, depth, True, False)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


def contact_clusters(users: pd.DataFrame) -> dict:
    """user_id -> (cluster_id, size) for clusters of two or more, by union-find."""
    import re
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for u, e, p in zip(users["user_id"], users["email"], users["phone"]):
        u = int(u)
        find(u)
        keys = []
        if _none(e) is not None and e.strip().lower() != "":
            keys.append("e:" + e.strip().lower())
        if _none(p) is not None and re.sub(r"[^0-9]", "", p) != "":
            keys.append("p:" + re.sub(r"[^0-9]", "", p))
        for k in keys:
            if k in owner:
                a, b = find(u), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = u
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out
