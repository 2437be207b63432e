"""A deliberately naive, single-process restatement of the engine's rules in
plain Python (csv module, dicts and loops), used only to cross-check the Spark
plans on small inputs.  It follows the written semantics line by line and
shares no code with the library."""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NAMES = {
    "customer code": "customer_code", "customer name": "customer_name", "channel type": "channel_type",
    "outlet type": "outlet_type", "loyalty program": "loyalty_program", "credit term": "credit_term",
    "salesman name": "salesman_name", "salesman type": "salesman_type", "beat": "beat",
    "document type": "document_type", "document no": "document_no", "document no.": "document_no",
    "document date": "document_date", "due days": "due_days", "over due days": "overdue_days",
    "overdue days": "overdue_days", "invoice status": "invoice_status", "rule book": "rule_book",
}


def norm(s):
    return re.sub(r"\s+", " ", s).strip().lower()


def canon(cell):
    k = norm(cell).rstrip(" ()?₹")
    if k in NAMES:
        return NAMES[k]
    return next((start for start in ("amount", "balance") if norm(cell).startswith(start)), norm(cell))


def cells_of(line):
    return next(csv.reader([line]))


def text(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def money(v):
    if v is None:
        return Decimal("0.00")
    s = v.strip()
    for p in ("Rs.", "₹"):
        if s.startswith(p):
            s = s[len(p):]
            break
    s = re.sub(r"[^0-9eE.\-+]", "", s)
    try:
        d = Decimal(s)
        if not d.is_finite():
            return Decimal("0.00")
        return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return Decimal("0.00")


def whole(v):
    v = text(v)
    if v is None:
        return None
    try:
        d = Decimal(v)
        if not d.is_finite():
            return None
        return int(d)
    except (InvalidOperation, ValueError):
        return None


def day(v):
    v = text(v)
    if v is None:
        return None
    m = re.match(r"^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$", v)
    if not m:
        return None
    try:
        return date.fromisoformat(m.group(1))
    except ValueError:
        return None


def inventory(files, lines):
    """files: list of dicts; lines: list of (file_name, line_no, line)."""
    by_file = defaultdict(list)
    for f, n, l in lines:
        by_file[f].append((n, l))
    out = {}
    for f in files:
        name = f["file_name"]
        ls = sorted(by_file.get(name, []))
        header = None
        for n, l in ls:
            if n <= 40:
                cs = [norm(c) for c in cells_of(l)]
                if "customer code" in cs and any(c.startswith("document type") for c in cs):
                    header = (n, cells_of(l))
                    break
        printed = None
        for n, l in ls:
            if n <= 3:
                m = re.search(r"at\s+(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2})", l)
                if m:
                    try:
                        printed = datetime.strptime(m.group(1), "%d/%m/%Y %H:%M:%S")
                        break
                    except ValueError:
                        pass
        as_on = f["as_on"] or (printed.date() if printed else f["received_at"].astimezone(timezone.utc).date())
        if header is None:
            status, mapped = "no_header", []
        else:
            mapped = [canon(c) for c in header[1]]
            status = "ok" if {"customer_code", "document_type", "document_no"} <= set(mapped) else "missing_columns"
        out[name] = dict(f, header_line=header[0] if header else None, printed_at=printed, as_on=as_on,
                         status=status, mapped=mapped, lines=ls)
    return out


def typed_rows(inv):
    rows = []
    for name, f in inv.items():
        if f["status"] != "ok":
            continue
        pos = {}
        for i, c in enumerate(f["mapped"]):
            pos.setdefault(c, i)
        for n, l in f["lines"]:
            if n <= f["header_line"]:
                continue
            cs = cells_of(l) if l else []

            def cell(c):
                i = pos.get(c)
                return cs[i] if i is not None and i < len(cs) else None

            r = dict(
                file_name=name, line_no=n,
                customer_code=text(cell("customer_code")), customer_name=text(cell("customer_name")),
                channel_type=text(cell("channel_type")), outlet_type=text(cell("outlet_type")),
                loyalty_program=text(cell("loyalty_program")), credit_term=whole(cell("credit_term")),
                salesman_name=text(cell("salesman_name")), salesman_type=text(cell("salesman_type")),
                beat=text(cell("beat")), document_type=(text(cell("document_type")) or "nan").upper(),
                document_no=text(cell("document_no")), document_date=day(cell("document_date")),
                amount=money(cell("amount")), balance=money(cell("balance")), due_days=whole(cell("due_days")),
                overdue_days=whole(cell("overdue_days")), invoice_status=text(cell("invoice_status")),
                source_ignored=(text(cell("rule_book")) or "").upper() == "IGNORE",
            )
            if r["customer_code"] is None or r["document_no"] is None:
                continue
            rows.append(r)
    return rows


def dedupe(rows):
    last = {}
    for r in rows:
        k = (r["file_name"], r["customer_code"], r["document_type"], r["document_no"])
        if k not in last or r["line_no"] > last[k]["line_no"]:
            last[k] = r
    return list(last.values())


def load(inv, rows):
    ok = [f for f in inv.values() if f["status"] == "ok"]
    win = {}
    for f in ok:
        k = (f["branch_code"], f["as_on"], f["snapshot_type"])
        if k not in win or (f["received_at"], f["file_name"]) > (win[k]["received_at"], win[k]["file_name"]):
            win[k] = f
    winner_of = {f["file_name"]: k for k, f in win.items()}
    docs = []
    for r in dedupe(rows):
        if r["file_name"] in winner_of:
            b, d, t = winner_of[r["file_name"]]
            docs.append(dict(r, branch_code=b, snapshot_date=d, snapshot_type=t, row_no=r["line_no"]))
    return win, docs


def applied(inv, rows):
    """Deduplicated rows grouped by file, files in arrival order."""
    by = defaultdict(list)
    for r in dedupe(rows):
        by[r["file_name"]].append(r)
    order = sorted(by, key=lambda f: (inv[f]["received_at"], f))
    return [(f, sorted(by[f], key=lambda r: r["line_no"])) for f in order]


def salesmen(inv, rows):
    out = {}
    for f, rs in applied(inv, rows):
        offers = {}
        for r in rs:
            n = r["salesman_name"]
            if n is None:
                continue
            out.setdefault(n, {"salesman_type": None, "first_file": f})
            if r["salesman_type"] is not None and n not in offers:
                offers[n] = r["salesman_type"]
        for n, t in offers.items():
            out[n]["salesman_type"] = t
    return out


BEAT_RULES = [
    (r"(?<!\w)ISS[_ ]", "ISS_TIRUPPUR"),
    (r"(?<!\w)PACE", "CBE_PACE"),
    (r"(?<!\w)MT(?!\w)|(?<!\w)MODERN", "MODERN_TRADE"),
    (r"(?<!\w)DIGITAL", "DIGITAL"),
    (r"(?<!\w)KEY ?AC", "KEY_ACCOUNTS"),
]


def beats(rows):
    out = {}
    for r in rows:
        b = r["beat"]
        if b is None or b in out:
            continue
        if "-" in b:
            code, name = b.split("-", 1)
            code, name = code.strip(), name.strip()
        else:
            code, name = None, b.strip()
        loc = "CBE"
        for pat, l in BEAT_RULES:
            if re.search(pat, name.upper()):
                loc = l
                break
        out[b] = dict(beat_code=code, beat_name=name, location=loc, is_pp=name.upper().endswith("PP"))
    return out


def customers(inv, rows):
    out = {}
    for f, rs in applied(inv, rows):
        per = {}
        for r in rs:
            c = per.setdefault(r["customer_code"], {"credit_term": 0})
            for a in ("customer_name", "channel_type", "outlet_type", "loyalty_program"):
                if r[a] is not None:
                    c[a] = r[a]
            c["credit_term"] = max(c["credit_term"], r["credit_term"] or 0)
        for code, c in per.items():
            o = out.setdefault(code, {"first_seen_on": None, "last_seen_on": None})
            for a in ("customer_name", "channel_type", "outlet_type", "loyalty_program"):
                o[a] = c.get(a)
            o["credit_term"] = c["credit_term"]
        for r in rs:
            o = out[r["customer_code"]]
            d = r["document_date"]
            if d is not None:
                o["first_seen_on"] = d if o["first_seen_on"] is None else min(o["first_seen_on"], d)
                o["last_seen_on"] = d if o["last_seen_on"] is None else max(o["last_seen_on"], d)
    return out


def derived_sales(inv, rows):
    out = {}
    for f, rs in applied(inv, rows):
        g = {}
        for r in rs:
            if r["document_type"] == "INV" and r["salesman_name"] and r["document_date"]:
                k = (r["document_date"].replace(day=1), r["customer_code"], r["salesman_name"])
                n, s = g.get(k, (0, Decimal("0")))
                g[k] = (n + 1, s + r["amount"])
        out.update(g)
    return out


def merged_sales(uploads, derived):
    by = defaultdict(list)
    for u in uploads:
        by[(u["sales_month"].replace(day=1), u["customer_code"], u["salesman_name"])].append(u)
    out = {}
    for k, us in by.items():
        best = max(us, key=lambda u: (u["uploaded_at"], u["upload_file"]))["upload_file"]
        keep = {tuple(sorted(u.items())) for u in us if u["upload_file"] == best}
        keep = [dict(t) for t in keep]
        cats = [u["category"] for u in keep if u["category"] is not None]
        out[k] = dict(invoice_count=sum(u["invoice_count"] for u in keep),
                      total_amount=sum(u["total_amount"] for u in keep), category=max(cats) if cats else None,
                      source="upload")
    for k, (n, s) in derived.items():
        if k not in out:
            out[k] = dict(invoice_count=n, total_amount=s, category=None, source="derived")
    return out


DEFAULTS = {"min_balance": 10, "exclude_cigarette": True, "cig_salesman_prefixes": ["TH"],
            "cig_salesman_names": ["MANIKANDAN VAN", "NANDAKUMAR VAN"], "cig_locations": ["CBE"],
            "use_source_ignore_flag": False, "pp_tolerance_days": 0, "pp_salesman_types": ["Grocery 2 Ds"]}


def scope(docs, sm, bt, settings):
    g = dict(DEFAULTS)
    g.update(settings)
    out = []
    for d in docs:
        st = sm.get(d["salesman_name"], {}).get("salesman_type") if d["salesman_name"] else None
        b = bt.get(d["beat"]) if d["beat"] else None
        name = b["beat_name"] if b else None
        loc = b["location"] if b else None
        types = g.get("pp_salesman_types")
        tol = g["pp_tolerance_days"] if (g["pp_tolerance_days"] > 0 and (name or "").upper().endswith("PP")
                                         and (types is None or st in types)) else 0
        base = d["overdue_days"] if d["overdue_days"] is not None else (d["due_days"] if d["due_days"] is not None else 0)
        eff = max(base - tol, 0)
        if not abs(d["balance"]) > Decimal(str(g["min_balance"])):
            continue
        if g["use_source_ignore_flag"] and d["source_ignored"]:
            continue
        if g["exclude_cigarette"] and d["salesman_name"] is not None:
            locs = g.get("cig_locations")
            up = d["salesman_name"].upper()
            if (locs is None or (loc or "CBE") in locs) and (
                up in [n.upper() for n in g["cig_salesman_names"]]
                or any(up.startswith(p.upper()) for p in g["cig_salesman_prefixes"])
            ):
                continue
        out.append(dict(d, salesman_type=st, location=loc, tolerance=tol, eff_overdue=eff))
    return out


def snap(r):
    return (r["branch_code"], r["snapshot_date"], r["snapshot_type"])


def D(x):
    return Decimal(str(x))


def r01(sc, p):
    types = p.get("document_types") or p.get("document_type") or ["DBN"]
    pref = [x.upper() for x in p.get("document_no_prefixes", ["DR"])]
    return [r for r in sc if (r["document_type"] in types or any(r["document_no"].upper().startswith(x) for x in pref))
            and r["balance"] > D(p.get("min_amount", 10)) and r["eff_overdue"] >= p.get("days", 14)]


def r02(sc, p):
    bill = [r for r in sc if r["document_type"] not in p.get("excluded_document_types", ["CRN"])
            and r["balance"] > D(p.get("min_balance", 10)) and r["salesman_name"] is not None]
    g = defaultdict(list)
    for r in bill:
        g[(snap(r), r["customer_code"], r["salesman_name"])].append(r)
    out = []
    for k, rs in g.items():
        if len(rs) >= p.get("min_documents", 2) and max(r["eff_overdue"] for r in rs) <= p.get("max_overdue_days", 30):
            out += rs
    return out


def r03(sc, p):
    d = p.get("overdue_days", 30)
    stuck = defaultdict(list)
    for r in sc:
        if r["salesman_name"] is not None and r["balance"] > D(p.get("min_balance", 10)) and r["eff_overdue"] > d:
            stuck[(snap(r), r["customer_code"])].append(r)
    out = []
    for r in sc:
        if r["document_type"] == "INV" and r["eff_overdue"] <= d and r["salesman_name"] is not None:
            peers = {s["salesman_name"] for s in stuck.get((snap(r), r["customer_code"]), [])}
            for s in peers:
                if s != r["salesman_name"]:
                    out.append((r, s))
    return out


def r05(sc, p):
    w = p.get("window_days", 10)
    perf = defaultdict(set)
    for r in sc:
        if r["document_type"] == "INV" and r["salesman_name"] is not None and r["due_days"] is not None and r["due_days"] <= w:
            perf[(snap(r), r["customer_code"])].add(r["salesman_name"])
    out = []
    for r in sc:
        if (r["document_type"] == "INV" and r["salesman_name"] is not None and r["balance"] > D(p.get("min_balance", 10))
                and r["eff_overdue"] < p.get("max_overdue_days", 30) and r["due_days"] is not None and r["due_days"] > w):
            for s in perf.get((snap(r), r["customer_code"]), ()):
                if s != r["salesman_name"]:
                    out.append((r, s))
    return out


def r07(sc, p):
    return [r for r in sc if r["document_type"] == "INV" and r["amount"] >= D(p.get("min_invoice_amount", 500))
            and r["balance"] > 0 and 100 * r["balance"] <= D(p.get("ratio_pct", 10)) * r["amount"]]


def r08(sc, p):
    mb = D(p.get("min_balance", 10))
    g = defaultdict(lambda: defaultdict(list))
    for r in sc:
        if r["document_type"] in ("INV", "OPN", "DBN") and r["balance"] > mb:
            g[(snap(r), r["customer_code"])][r["salesman_name"]].append(r)
    good = set()
    for k, groups in g.items():
        if (len(groups) >= p.get("min_salesmen", 2) and all(len(v) == 1 for v in groups.values())
                and all(min(x["eff_overdue"] for x in v) > p.get("overdue_days", 30) for v in groups.values())):
            good.add(k)
    return [r for r in sc if (snap(r), r["customer_code"]) in good and r["balance"] > mb]


def r09(sc, p):
    return [r for r in sc if r["document_type"] in p.get("document_types", ["INV", "OPN", "DBN"])
            and r["balance"] > D(p.get("min_balance", 10)) and r["eff_overdue"] > p.get("overdue_days", 30)]


def r14(sc, p):
    g = defaultdict(list)
    for r in sc:
        if r["document_type"] == "INV" and r["eff_overdue"] > p.get("overdue_days", 30):
            g[(snap(r), r["customer_code"], r["salesman_name"])].append(r)
    out = []
    for k, rs in g.items():
        ta = sum(r["amount"] for r in rs)
        tb = sum(r["balance"] for r in rs)
        if (ta >= D(p.get("min_invoice_amount", 500)) and ta > 0 and 100 * tb >= D(p.get("min_ratio_pct", 80)) * ta
                and 100 * tb <= D(p.get("max_ratio_pct", 100)) * ta):
            out.append(k)
    return out


def r15(sc, p):
    g = defaultdict(list)
    for r in sc:
        if r["document_type"] == "INV":
            g[(snap(r), r["customer_code"])].append(r)
    out = []
    for k, rs in g.items():
        dd = [r["due_days"] for r in rs if r["due_days"] is not None]
        if dd and min(dd) >= p.get("dormant_days", 45) and max(dd) <= p.get("was_active_within_days", 180):
            out.append(k)
    return out


def r17(sc, p):
    gap = p.get("gap_days", 21)
    per = defaultdict(list)
    for r in sc:
        if r["document_type"] == "INV" and r["beat"] is not None:
            per[(snap(r), r["beat"], r["customer_code"])].append(r["due_days"])
    days = {k: min([x for x in v if x is not None], default=None) for k, v in per.items()}
    fresh = defaultdict(list)
    for (s, b, c), v in days.items():
        if v is not None:
            fresh[(s, b)].append(v)
    return [k for k, v in days.items() if v is not None and v >= gap and fresh[(k[0], k[1])] and min(fresh[(k[0], k[1])]) < gap]


def r18(sc, p, cust, n_snapshots):
    if n_snapshots < 2:
        return []
    out = []
    for r in sc:
        f = cust.get(r["customer_code"], {}).get("first_seen_on")
        if f is None:
            continue
        age = (r["snapshot_date"] - f).days
        if (age <= p.get("new_within_days", 60) and r["document_type"] == "INV"
                and r["balance"] > D(p.get("min_balance", 10)) and r["eff_overdue"] > p.get("overdue_days", 15)):
            out.append(r)
    return out


def windows(sales, anchor, m):
    lo = anchor
    for _ in range(m):
        lo = (lo - timedelta(days=1)).replace(day=1)
    return lo


def r04(sc, p, sales):
    m = p.get("months", 3)
    out = []
    for r in sc:
        if not (r["document_type"] == "INV" and r["amount"] >= D(p.get("min_invoice_amount", 1000))
                and r["due_days"] is not None and r["due_days"] <= p.get("recent_days", 30)):
            continue
        anchor = r["snapshot_date"].replace(day=1)
        lo = windows(sales, anchor, m)
        rows = [(k, v) for k, v in sales.items() if k[1] == r["customer_code"] and lo <= k[0] < anchor]
        if not rows:
            continue
        hist = sum(v["total_amount"] for k, v in rows)
        inv = sum(v["invoice_count"] for k, v in rows)
        months = len({k[0] for k, v in rows})
        div = inv if p.get("average_basis", "monthly") == "per_invoice" else m
        if div > 0 and hist > 0 and months >= m and 100 * div * r["amount"] > (100 + D(p.get("threshold_pct", 10))) * hist:
            out.append(r)
    return out


def r16(sc, p, sales):
    m = p.get("months", 3)
    shops = {(snap(r), r["customer_code"]) for r in sc}
    out = []
    for (s, c) in shops:
        anchor = s[1].replace(day=1)
        lo = windows(sales, anchor, m)
        hist_rows = [v for k, v in sales.items() if k[1] == c and lo <= k[0] < anchor]
        if not hist_rows:
            continue
        hist = sum(v["total_amount"] for v in hist_rows)
        cur = sum(v["total_amount"] for k, v in sales.items() if k[1] == c and k[0] == anchor)
        if hist > 0 and 100 * m * cur < D(p.get("drop_below_pct", 50)) * hist:
            out.append((s, c))
    return out


def r06(sc, p, categories, pairs):
    billed = defaultdict(list)
    for r in sc:
        if r["document_type"] == "INV" and r["salesman_name"] is not None and r["salesman_name"] in categories:
            billed[(snap(r), r["customer_code"], categories[r["salesman_name"]])].append(r)
    out = set()
    for (s, c, cat), rs in billed.items():
        dd = [r["due_days"] for r in rs if r["due_days"] is not None]
        if not dd or min(dd) > p.get("window_days", 10):
            continue
        for a, b in pairs:
            if a == cat and (s, c, b) not in billed:
                out.add((s, c, cat, b))
    return sorted(out, key=str)


def exceptions_filter(rows, excs, code):
    """rows: list of (customer_code, salesman_name, payload)."""
    act = [e for e in excs if e["is_active"] and e["rule_code"] == code]
    keep = []
    for c, s, x in rows:
        hit = any((e["customer_code"] is None or e["customer_code"] == c)
                  and (e["salesman_name"] is None or (s is not None and e["salesman_name"] == s)) for e in act)
        if not hit:
            keep.append((c, s, x))
    return keep


def params_for(catalog, settings, code):
    g = dict(DEFAULTS)
    g.update(settings)
    for r in catalog:
        if r["rule_code"] == code:
            g.update(json.loads(r["params"]) if r["params"] else {})
    return g
