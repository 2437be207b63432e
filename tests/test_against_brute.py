"""The Spark plans against the naive restatement in ``brute.py`` over whole
small table sets: the smallest scale and the set with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import json
from datetime import timezone

import pyarrow.parquet as pq
import pytest

import brute
from duebook.feed import Feed, Ledger
from duebook.plans.rulebook import RuleBook

SETS = ["sf0.001", "odd"]


def rows_of(path, name):
    t = pq.read_table(f"{path}/{name}.parquet")
    return t.to_pylist()


@pytest.fixture(scope="module", params=SETS)
def world(request, spark, tables_root):
    path = tables_root / request.param
    if not path.exists():
        pytest.skip(f"{path} missing")
    files = rows_of(path, "report_files")
    for f in files:
        f["received_at"] = f["received_at"].astimezone(timezone.utc)
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in rows_of(path, "report_lines")]
    lines = sorted(set(lines))
    inv = brute.inventory(files, lines)
    typed = brute.typed_rows(inv)
    win, docs = brute.load(inv, typed)
    settings_rows = sorted(rows_of(path, "scope_settings"), key=lambda r: (r["updated_at"], r["settings_id"]))
    settings = json.loads(settings_rows[-1]["params"]) if settings_rows else {}
    catalog = rows_of(path, "rule_catalog")
    sm = brute.salesmen(inv, typed)
    bt = brute.beats([r for r in typed])
    cust = brute.customers(inv, typed)
    sales = brute.merged_sales(rows_of(path, "sales_uploads"), brute.derived_sales(inv, typed))
    sc = brute.scope(docs, sm, bt, settings)
    lg = Ledger(Feed.from_dir(spark, str(path)), materialize=True)
    return dict(path=path, inv=inv, typed=typed, win=win, docs=docs, sm=sm, bt=bt, cust=cust, sales=sales,
                sc=sc, settings=settings, catalog=catalog, lg=lg, book=RuleBook(lg),
                excs=rows_of(path, "rule_exceptions"), overrides=rows_of(path, "category_overrides"),
                pairs={(r["category"], r["expects_category"]) for r in rows_of(path, "category_pairs")})


def test_inventory(world):
    got = {r["file_name"]: r for r in world["lg"].inventory.collect()}
    assert set(got) == set(world["inv"])
    for name, f in world["inv"].items():
        g = got[name]
        assert (g["header_line"], g["as_on"], g["status"]) == (f["header_line"], f["as_on"], f["status"]), name
        assert g["printed_at"] == f["printed_at"], name


TYPED = ["file_name", "line_no", "customer_code", "customer_name", "channel_type", "outlet_type", "loyalty_program",
         "credit_term", "salesman_name", "salesman_type", "beat", "document_type", "document_no", "document_date",
         "amount", "balance", "due_days", "overdue_days", "invoice_status", "source_ignored"]


def test_typed_rows(world):
    got = {tuple(r[c] for c in TYPED) for r in world["lg"].typed.collect()}
    want = {tuple(r[c] for c in TYPED) for r in world["typed"]}
    assert got == want


def test_documents(world):
    cols = ["branch_code", "snapshot_date", "snapshot_type", "row_no"] + TYPED[2:]
    got = sorted(tuple(r[c] for c in cols) for r in world["lg"].documents.collect())
    want = sorted(tuple(r[c] for c in cols) for r in world["docs"])
    assert got == want


def test_dimensions(world):
    lg = world["lg"]
    assert {r["salesman_name"]: (r["salesman_type"], r["first_file"]) for r in lg.salesmen.collect()} == {
        k: (v["salesman_type"], v["first_file"]) for k, v in world["sm"].items()
    }
    assert {r["raw_beat"]: (r["beat_code"], r["beat_name"], r["location"], r["is_pp"]) for r in lg.beats.collect()} == {
        k: (v["beat_code"], v["beat_name"], v["location"], v["is_pp"]) for k, v in world["bt"].items()
    }
    attrs = ["customer_name", "channel_type", "outlet_type", "loyalty_program", "credit_term", "first_seen_on", "last_seen_on"]
    assert {r["customer_code"]: tuple(r[a] for a in attrs) for r in lg.customers.collect()} == {
        k: tuple(v[a] for a in attrs) for k, v in world["cust"].items()
    }


def test_sales(world):
    got = {
        (r["month_start"], r["customer_code"], r["salesman_name"]): (r["invoice_count"], r["total_amount"], r["category"], r["source"])
        for r in world["lg"].sales.collect()
    }
    want = {k: (v["invoice_count"], v["total_amount"], v["category"], v["source"]) for k, v in world["sales"].items()}
    assert got == want


def test_scope(world):
    key = ["branch_code", "snapshot_date", "snapshot_type", "customer_code", "document_type", "document_no"]
    got = sorted(tuple(r[c] for c in key + ["tolerance", "eff_overdue", "location"]) for r in world["lg"].scope.collect())
    want = sorted(tuple(r[c] for c in key + ["tolerance", "eff_overdue", "location"]) for r in world["sc"])
    assert got == want


def doc_key(r):
    return (r["branch_code"], r["snapshot_date"], r["snapshot_type"], r["customer_code"], r["document_type"], r["document_no"])


def expected(world, code):
    p = brute.params_for(world["catalog"], world["settings"], code)
    sc = world["sc"]
    n_snap = len(world["win"])
    cats = {}
    over = {}
    for o in sorted(world["overrides"], key=lambda o: (o["set_at"], o["category"])):
        over[o["salesman_name"]] = o["category"]
    for name, v in world["sm"].items():
        t = (v["salesman_type"] or "").lower()
        by_type = "ATTA" if "grocery" in t else "AGARBATHI" if "fmcg van" in t else "FOODS" if "convenience" in t else "PCP"
        cats[name] = over.get(name, by_type)
    if code in ("R01_DBN_OVERDUE", "R02_SAME_SALESMAN_DOUBLE_BILL", "R07_LOW_OUTSTANDING_RATIO", "R08_CHRONIC_DEFAULT_CUSTOMER",
                "R09_OVER_30_DAY_INVOICE", "R18_NEW_CUSTOMER_RISK", "R04_STOCK_DUMPING"):
        fn = {"R01_DBN_OVERDUE": brute.r01, "R02_SAME_SALESMAN_DOUBLE_BILL": brute.r02,
              "R07_LOW_OUTSTANDING_RATIO": brute.r07, "R08_CHRONIC_DEFAULT_CUSTOMER": brute.r08,
              "R09_OVER_30_DAY_INVOICE": brute.r09}.get(code)
        if code == "R18_NEW_CUSTOMER_RISK":
            rows = brute.r18(sc, p, world["cust"], n_snap)
        elif code == "R04_STOCK_DUMPING":
            rows = brute.r04(sc, p, world["sales"])
        else:
            rows = fn(sc, p)
        kept = brute.exceptions_filter([(r["customer_code"], r["salesman_name"], r) for r in rows], world["excs"], code)
        return sorted(doc_key(x) for _, _, x in kept)
    if code in ("R03_CROSS_SALESMAN_CREDIT_BLOCK", "R05_UNDERPERFORMING_SALESMAN"):
        pairs = brute.r03(sc, p) if code.startswith("R03") else brute.r05(sc, p)
        kept = brute.exceptions_filter([(r["customer_code"], r["salesman_name"], (r, s)) for r, s in pairs], world["excs"], code)
        return sorted(doc_key(r) + (s,) for _, _, (r, s) in kept)
    if code == "R14_HIGH_UNCOLLECTED_RATIO":
        kept = brute.exceptions_filter([(k[1], k[2], k) for k in brute.r14(sc, p)], world["excs"], code)
        return sorted(k[0] + (k[1], str(k[2])) for _, _, k in kept)
    if code in ("R15_DORMANT_CUSTOMER", "R16_SUDDEN_DROP"):
        keys = brute.r15(sc, p) if code.startswith("R15") else brute.r16(sc, p, world["sales"])
        if code.startswith("R16"):
            return sorted(k[0] + (k[1],) for k in keys)
        sal = {}
        for r in sc:
            if r["document_type"] == "INV" and r["salesman_name"] is not None:
                k = (brute.snap(r), r["customer_code"])
                sal[k] = max(sal.get(k, r["salesman_name"]), r["salesman_name"])
        kept = brute.exceptions_filter([(k[1], sal.get(k), k) for k in keys], world["excs"], code)
        return sorted(k[0] + (k[1],) for _, _, k in kept)
    if code == "R17_BEAT_COVERAGE_GAP":
        sal = {}
        for r in sc:
            if r["document_type"] == "INV" and r["beat"] is not None and r["salesman_name"] is not None:
                k = (brute.snap(r), r["beat"], r["customer_code"])
                sal[k] = max(sal.get(k, r["salesman_name"]), r["salesman_name"])
        kept = brute.exceptions_filter([(k[2], sal.get(k), k) for k in brute.r17(sc, p)], world["excs"], code)
        return sorted(k[0] + (k[1], k[2]) for _, _, k in kept)
    if code == "R06_LOST_POTENTIAL_SALE":
        sal = {}
        for r in sc:
            if r["document_type"] == "INV" and r["salesman_name"] in cats:
                k = (brute.snap(r), r["customer_code"], cats[r["salesman_name"]])
                sal[k] = max(sal.get(k, r["salesman_name"]), r["salesman_name"])
        keys = brute.r06(sc, p, cats, world["pairs"])
        kept = brute.exceptions_filter([(k[1], sal.get((k[0], k[1], k[2])), k) for k in keys], world["excs"], code)
        return sorted(k[0] + (k[1], k[2], k[3]) for _, _, k in kept)
    raise KeyError(code)


def got_keys(world, code):
    rows = world["book"].rule_rows(code).collect()
    def snapk(r):
        return (r["branch_code"], r["snapshot_date"], r["snapshot_type"])

    if code.startswith("R03"):
        return sorted(doc_key(r) + (r["blocking_salesman"],) for r in rows)
    if code.startswith("R05"):
        return sorted(doc_key(r) + (r["peer_salesman"],) for r in rows)
    if code.startswith("R14"):
        return sorted(snapk(r) + (r["customer_code"], str(r["salesman_name"])) for r in rows)
    if code.startswith("R15") or code.startswith("R16"):
        return sorted(snapk(r) + (r["customer_code"],) for r in rows)
    if code.startswith("R17"):
        return sorted(snapk(r) + (r["beat"], r["customer_code"]) for r in rows)
    if code.startswith("R06"):
        return sorted(snapk(r) + (r["customer_code"], r["billed_category"], r["missing_category"]) for r in rows)
    return sorted(doc_key(r) for r in rows)


CODES = ["R01_DBN_OVERDUE", "R02_SAME_SALESMAN_DOUBLE_BILL", "R03_CROSS_SALESMAN_CREDIT_BLOCK", "R04_STOCK_DUMPING",
         "R05_UNDERPERFORMING_SALESMAN", "R06_LOST_POTENTIAL_SALE", "R07_LOW_OUTSTANDING_RATIO",
         "R08_CHRONIC_DEFAULT_CUSTOMER", "R09_OVER_30_DAY_INVOICE", "R14_HIGH_UNCOLLECTED_RATIO", "R15_DORMANT_CUSTOMER",
         "R16_SUDDEN_DROP", "R17_BEAT_COVERAGE_GAP", "R18_NEW_CUSTOMER_RISK"]


@pytest.mark.parametrize("code", CODES)
def test_rule(world, code):
    want = expected(world, code)
    got = got_keys(world, code)
    assert got == want
    assert len(got) == len(set(got))


def test_backfill_is_the_union_of_rule_rows(world):
    book = world["book"]
    v = book.violations()
    per_rule = {r["rule_code"]: r["n"] for r in v.groupBy("rule_code").count().withColumnRenamed("count", "n").collect()}
    for code in book.running_codes():
        assert per_rule.get(code, 0) == book.rule_rows(code).count(), code
    assert v.filter("snapshot_date IS NULL OR customer_code IS NULL").count() == 0


def test_one_snapshot_alone_gives_its_rows(world):
    from pyspark.sql import functions as F

    lg, book = world["lg"], world["book"]
    snap = lg.winners.orderBy(F.col("snapshot_date").desc(), "branch_code").select(
        "branch_code", "snapshot_date", "snapshot_type").first()
    cond = ((F.col("branch_code") == snap[0]) & (F.col("snapshot_date") == snap[1])
            & (F.col("snapshot_type") == snap[2]))
    alone = book.violations(lg.scope_of(lg.documents.filter(cond)))
    cols = ["rule_code", "customer_code", "salesman_name", "document_no", "reason"]
    assert sorted((tuple(r) for r in alone.select(*cols).collect()), key=repr) == sorted(
        (tuple(r) for r in book.violations().filter(cond).select(*cols).collect()), key=repr
    )


def test_duplicate_lines_and_superseded_files(world):
    from duebook import jobs

    spark, path = world["lg"].spark, str(world["path"])
    groups = {}
    for r in world["typed"]:
        groups.setdefault((r["file_name"], r["customer_code"], r["document_type"], r["document_no"]), []).append(r)
    want = set()
    for k, rs in groups.items():
        kept = max(rs, key=lambda r: r["line_no"])
        for r in rs:
            if r["line_no"] < kept["line_no"]:
                same = all(r[c] == kept[c] for c in TYPED[2:])
                want.add((r["file_name"], r["line_no"], kept["line_no"], same))
    got = {(r["file_name"], r["line_no"], r["kept_line_no"], r["same_values"])
           for r in jobs.duplicate_document_lines(spark, path).collect()}
    assert got == want

    winners = {f["file_name"] for f in world["win"].values()}
    by_snap = {k: f["file_name"] for k, f in world["win"].items()}
    want = set()
    for name, f in world["inv"].items():
        if name in winners:
            continue
        if f["status"] != "ok":
            want.add((name, "refused", f["status"], None))
        else:
            want.add((name, "replaced", None, by_snap[(f["branch_code"], f["as_on"], f["snapshot_type"])]))
    got = {(r["file_name"], r["outcome"], r["reason"], r["winner_file"]) for r in jobs.superseded_files(spark, path).collect()}
    assert got == want


def as_of(world, last):
    """The world when the file ``last`` had arrived, its scope cut to that file's snapshot."""
    inv = {n: f for n, f in world["inv"].items() if (f["received_at"], n) <= (last["received_at"], last["file_name"])}
    typed = [r for r in world["typed"] if r["file_name"] in inv]
    win, docs = brute.load(inv, typed)
    sm = brute.salesmen(inv, typed)
    here = (last["branch_code"], last["as_on"], last["snapshot_type"])
    scope = brute.scope([d for d in docs if brute.snap(d) == here], sm, world["bt"], world["settings"])
    sales = brute.merged_sales(rows_of(world["path"], "sales_uploads"), brute.derived_sales(inv, typed))
    return {**world, "inv": inv, "typed": typed, "win": win, "sm": sm, "sc": scope, "sales": sales,
            "cust": brute.customers(inv, typed)}


def test_each_replayed_run_knows_only_what_had_arrived(world):
    from duebook import jobs

    got = {}
    for r in jobs.load_and_run(world["lg"].spark, str(world["path"])).collect():
        key = doc_key(r) if r["rule_code"][:3] != "R16" else (*doc_key(r)[:3], r["customer_code"])
        got.setdefault(r["rule_code"], []).append(key)
    states = [as_of(world, f) for f in world["win"].values()]
    for code in ("R04_STOCK_DUMPING", "R09_OVER_30_DAY_INVOICE", "R16_SUDDEN_DROP", "R18_NEW_CUSTOMER_RISK"):
        assert sorted(got.get(code, [])) == sorted(k for state in states for k in expected(state, code)), code


def consecutive(world):
    """Each snapshot that has a previous one: its key, that one's date, and the documents of both by key."""
    by = {}
    for d in world["docs"]:
        by.setdefault(brute.snap(d), {})[(d["customer_code"], d["document_type"], d["document_no"])] = d
    for branch, kind in {(b, t) for b, _, t in world["win"]}:
        dates = sorted(d for b, d, t in world["win"] if (b, t) == (branch, kind))
        for before, now in zip(dates, dates[1:]):
            yield (branch, now, kind), before, by.get((branch, now, kind), {}), by.get((branch, before, kind), {})


def test_receivables_between_reports(world):
    from duebook import jobs

    spark, path = world["lg"].spark, str(world["path"])
    moves, payments, counted = {}, {}, {}
    for at, before, now, then in sorted(consecutive(world), key=lambda c: c[0]):
        for key in now.keys() | then.keys():
            new, old = (side[key]["balance"] or 0 if key in side else 0 for side in (now, then))
            m = moves.setdefault((*at, key[0]), [before, 0, 0, 0, 0, 0, 0])
            m[1] += old
            m[2] += new if key not in then else 0
            m[3] += max(new - old, 0) if key in now and key in then else 0
            m[4] += max(old - new, 0) if key in now and key in then else 0
            m[5] += old if key not in now else 0
            m[6] += new
            if old > 0 and new < old:
                series = (at[0], at[2], *key)
                counted[series] = counted.get(series, 0) + 1
                dated = then[key]["document_date"]
                payments[(*at, *key)] = (before, then[key]["salesman_name"], old - new, new,
                                         (at[1] - dated).days if dated else None, counted[series])
    names = ["branch_code", "snapshot_date", "snapshot_type", "customer_code"]
    sums = ["previous_date", "opening", "added", "raised", "reduced", "cleared", "closing"]
    got = {tuple(r[c] for c in names): [r[c] for c in sums] for r in jobs.receivables_rollforward(spark, path).collect()}
    assert got == moves
    names += ["document_type", "document_no"]
    paid = ["previous_date", "salesman_name", "amount", "remaining", "age_days", "payment_no"]
    got = {tuple(r[c] for c in names): tuple(r[c] for c in paid) for r in jobs.derived_collections(spark, path).collect()}
    assert got == payments


def test_credit_exposure(world):
    from duebook import jobs

    shops = {}
    for d in world["docs"]:
        shops.setdefault((brute.snap(d), d["customer_code"]), []).append(d)
    want = {}
    for (at, code), docs in shops.items():
        term = max(d["credit_term"] or 0 for d in docs)
        late = []
        for d in docs:
            age = d["due_days"]
            if age is None and d["document_date"]:
                age = (at[1] - d["document_date"]).days
            if (d["balance"] or 0) > 0 and age is not None and age > term:
                late.append((d["balance"], age - term))
        want[(*at, code)] = [term, sum(d["balance"] or 0 for d in docs), sum(b for b, _ in late), max([a for _, a in late], default=0), None]
    for at in {k[:3] for k in want}:
        holds = sorted((-v[2], -v[3], k[3]) for k, v in want.items() if k[:3] == at and v[3] > 0)
        for rank, (_, _, code) in enumerate(holds, 1):
            want[(*at, code)][4] = rank
    rows = jobs.customer_credit_exposure(world["lg"].spark, str(world["path"])).collect()
    assert {tuple(r[:4]): list(r[4:]) for r in rows} == want


def test_what_becomes_of_flags(world):
    from duebook import jobs

    spark, path = world["lg"].spark, str(world["path"])
    found = [r.asDict() for r in world["book"].violations().collect()]
    flags = {}
    for r in found:
        flags.setdefault((brute.snap(r), r["rule_code"]), set()).add((r["customer_code"], r["salesman_name"], r["document_no"]))
    want = {}
    for at, before, _, _ in consecutive(world):
        for (snap, code), there in flags.items():
            if snap == (at[0], before, at[2]):
                want[(*snap, code, at[1])] = (len(there), len(there & flags.get((at, code), set())))
    assert {tuple(r[:5]): tuple(r[5:]) for r in jobs.rule_flag_persistence(spark, path).collect()} == want

    latest = {tuple(r) for r in jobs.latest_snapshot(spark, path).collect()}
    want = {}
    for r in found:
        if brute.snap(r) in latest:
            line = tuple(r[c] for c in ("branch_code", "salesman_name", "customer_code", "document_type", "document_no"))
            want.setdefault(line, []).append(r)
    got = {tuple(r[:5]): r for r in jobs.salesman_worklists(spark, path).collect()}
    assert got.keys() == want.keys()
    for line, rows in want.items():
        reasons = sorted({(r["rule_code"], r["reason"]) for r in rows})
        assert got[line]["rules"] == sorted({r["rule_code"] for r in rows})
        assert got[line]["reasons"] == [text for _, text in reasons]
        assert got[line]["balance"] == max((r["balance"] for r in rows if r["balance"] is not None), default=None)

    trial = jobs.rule_what_if(spark, path).collect()
    assert len(trial) == len(world["win"]) * len(world["book"].running_codes())
    for r in trial:
        rows = [v for v in found if (*brute.snap(v), v["rule_code"]) == tuple(r[:4])]
        assert (r["hits"], r["exposure"]) == (len(rows), sum(v["balance"] or 0 for v in rows))
        if r["rule_code"] == "R09_OVER_30_DAY_INVOICE":
            rows = [v for v in rows if v["overdue_days"] > 45]
        assert (r["trial_hits"], r["trial_exposure"]) == (len(rows), sum(v["balance"] or 0 for v in rows))


def test_categories_bought_together(world):
    from duebook import jobs

    lg = world["lg"]
    implied = {r["salesman_name"]: r["category"] for r in lg.categories.collect()}
    buyers = {}
    for (_, customer, salesman), v in world["sales"].items():
        category = v["category"] or implied.get(salesman)
        if category is not None:
            buyers.setdefault(category, set()).add(customer)
    everyone = len(set().union(*buyers.values()))
    want = {}
    for a, mine in buyers.items():
        for b, theirs in buyers.items():
            if a != b and mine & theirs:
                both = len(mine & theirs)
                want[a, b] = (len(mine), both, both / len(mine), both / len(mine) / (len(theirs) / everyone), (a, b) in world["pairs"])
    got = {tuple(r[:2]): tuple(r[2:]) for r in jobs.category_affinity(lg.spark, str(world["path"])).collect()}
    assert got.keys() == want.keys()
    for pair, figures in want.items():
        assert got[pair] == pytest.approx(figures)
