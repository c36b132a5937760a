"""Operators checked against brute force, exact laws and made-up edge cases.

Rows built here are invented for the tests.
"""

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions import classify
from ledgerloom.functions.money import cents_to_dollars
from ledgerloom.operators.hierarchy import cross_company_customer_match, resolve_parent_chains
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.plans import jobs

from .builders import extract
from .conftest import data_dir


def test_rank_within_groups_matches_row_number(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "c"]) if i % 7 else "a", i, rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    ranked = rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "r", "n", num_partitions=9)
    expected = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")))
    got = {(r.g, r.id): (r.r, r.n) for r in ranked.collect()}
    sizes = {r.g: r.c for r in df.groupBy("g").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {(r.g, r.id): (r.r, sizes[r.g]) for r in expected.collect()}


def _walk(parents, node):
    seen, chain, cur = {}, [], node
    while cur is not None and cur not in seen:
        seen[cur] = len(chain)
        chain.append(cur)
        cur = parents.get(cur)
    if cur is None:
        return chain[-1], len(chain) - 1
    cycle = chain[seen[cur]:]
    root = min(cycle)
    return root, chain.index(root)


def test_parent_chains_with_cycles_and_dangling_parents(spark):
    # made-up forest: chains, a dangling parent, a 3-cycle with a tail, a self loop
    links = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 10: 11, 11: 12, 12: 10, 13: 12, 14: 13, 20: 20, 21: 20}
    rows = [("co", k, v) for k, v in links.items()] + [("other", 1, None), ("other", 2, 1)]
    df = spark.createDataFrame(rows, "source_company string, id long, parent_id long")
    got = {(r.source_company, r.id): (r.root_id, r.depth) for r in resolve_parent_chains(df).collect()}
    known = {k: (v if v in links else None) for k, v in links.items()}
    want = {("co", k): _walk(known, k) for k in links}
    want.update({("other", 1): (1, 0), ("other", 2): (1, 1)})
    assert got == want


def test_cross_company_match_against_union_find(spark):
    rng = random.Random(11)
    partners = []
    for co in ("kestrel", "lumen"):
        for i in range(1, 120):
            vat = rng.choice([None, "", f"DE {rng.randint(1, 30)}", f"de{rng.randint(1, 30)}"])
            email = rng.choice([None, "  ", f" Mail{rng.randint(1, 40)}@X.org", f"mail{rng.randint(1, 40)}@x.org "])
            partners.append(dict(id=i, source_company=co, vat=vat, email=email, commercial_partner_id=i))
    df = extract(spark, "res_partner", partners)
    got = {(r.source_company, r.partner_id): (r.group_id, r.group_size) for r in cross_company_customer_match(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owners = {}
    for p in partners:
        node = (p["source_company"], p["id"])
        find(node)
        keys = []
        if p["vat"] and "".join(p["vat"].split()):
            keys.append("vat:" + "".join(p["vat"].split()).upper())
        if p["email"] and p["email"].strip():
            keys.append("email:" + p["email"].strip().lower())
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(node)
                parent[max(a, b)] = min(a, b)
            else:
                owners[k] = node
    groups = {}
    for p in partners:
        groups.setdefault(find((p["source_company"], p["id"])), []).append((p["source_company"], p["id"]))
    want = {}
    for members in groups.values():
        low = min(members)
        for m in members:
            want[m] = (f"{low[0]}:{low[1]}", len(members))
    assert got == want


def test_audit_sample_laws(spark):
    source = data_dir("sf0.01")
    ledger = jobs._warehouse(spark, source).fct_general_ledger
    from ledgerloom.operators.sampling import audit_sample_lines

    a = {r.gl_line_key for r in audit_sample_lines(ledger.repartition(3), 0.05, 99).select("gl_line_key").collect()}
    b = {r.gl_line_key for r in audit_sample_lines(ledger.repartition(11), 0.05, 99).select("gl_line_key").collect()}
    assert a == b and a
    keys = {r.gl_line_key for r in ledger.select("gl_line_key").collect()}
    assert a <= keys
    per_company = ledger.groupBy("source_company").count().collect()
    sampled = dict(audit_sample_lines(ledger, 0.05, 99).groupBy("source_company").count().collect())
    for co, n in per_company:
        expected, sd = 0.05 * n, (n * 0.05 * 0.95) ** 0.5
        assert abs(sampled.get(co, 0) - expected) <= 4 * sd


def test_approx_distinct_customers_within_bounds(spark):
    source = data_dir("sf0.01")
    w = jobs._warehouse(spark, source)
    got = {(r.source_company, r.posting_month): r.customers for r in jobs.approx_distinct_customers_monthly(spark, source).collect()}
    exact = {
        (r.source_company, r.posting_month): r.n
        for r in w.fct_general_ledger.where("move_type = 'out_invoice' AND partner_id IS NOT NULL")
        .groupBy("source_company", "posting_month")
        .agg(F.countDistinct("partner_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    source = data_dir("sf0.01")
    w = jobs._warehouse(spark, source)
    values = {}
    for r in w.staged("stg_sale_order").where("order_state IN ('sale', 'done')").select(
        "source_company", F.year("order_date").alias("y"), F.col("amount_total").cast("double").alias("v")
    ).collect():
        values.setdefault((r.source_company, r.y), []).append(r.v)
    for r in jobs.approx_order_value_quantiles(spark, source).collect():
        vals = sorted(values[(r.source_company, r.order_year)])
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def test_cents_to_dollars_round_trip(spark, small_dir):
    out = jobs.cents_to_dollars(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/account_move_line.parquet")
    assert out.count() == raw.count()
    joined = out.join(raw.select("source_company", F.col("id").alias("line_id"), "debit"), ["source_company", "line_id"])
    assert joined.where(F.col("amount") != F.col("debit")).count() == 0
    df = spark.createDataFrame([(1,), (-1,), (5,), (None,), (123456789,)], "c long")
    got = [r.a for r in df.select(cents_to_dollars("c").alias("a")).collect()]
    assert got == [D("0.01"), D("-0.01"), D("0.05"), None, D("1234567.89")]
    assert [r.a for r in df.select(cents_to_dollars("c", 1).alias("a")).collect()][:3] == [D("0.0"), D("0.0"), D("0.1")]


def test_duplicate_profile_law(spark, odd_dir):
    rows = jobs.source_duplicate_profile(spark, odd_dir).collect()
    assert rows
    assert any(r.exact_repeats > 0 for r in rows) and any(r.superseded_versions > 0 for r in rows)
    for r in rows:
        assert r.rows == r.distinct_keys + r.exact_repeats + r.superseded_versions


@pytest.mark.parametrize(
    "account_type,section,statement,normal",
    [
        (None, "Other", "Income Statement", "Credit"),
        ("asset_new", "Other", "Income Statement", "Debit"),
        ("expense_direct_cost", "Expenses", "Income Statement", "Debit"),
        ("equity_unaffected", "Equity", "Balance Sheet", "Credit"),
        ("Asset_cash", "Other", "Income Statement", "Credit"),
    ],
)
def test_account_classification(spark, account_type, section, statement, normal):
    df = spark.createDataFrame([(account_type,)], "t string")
    row = df.select(
        classify.financial_statement_section("t"), classify.statement_type("t"), classify.normal_balance("t")
    ).first()
    assert tuple(row) == (section, statement, normal)


def test_levels_segments_and_directions(spark):
    codes = spark.createDataFrame([("11",), ("111",), ("1111",), ("11111",), ("111111",), ("1111111",), (None,), ("11 ",)], "c string")
    assert [r[0] for r in codes.select(classify.account_level("c")).collect()] == [1, 2, 2, 3, 3, 4, 4, 2]
    spend = spark.createDataFrame([(D(x),) for x in ("-1", "0", "0.01", "9999.99", "10000", "50000", "100000")], "s decimal(18,2)")
    assert [r[0] for r in spend.select(classify.customer_segment("s")).collect()] == [
        "Prospect", "Prospect", "Small", "Small", "SMB", "Mid-Market", "Enterprise"]
    moves = spark.createDataFrame([(8, 12), (12, 8), (8, 8), (None, None), (12, 9)], "a long, b long")
    assert [r[0] for r in moves.select(classify.movement_type("a", "b")).collect()] == [
        "Incoming", "Outgoing", "Incoming", "Internal", "Internal"]


def test_cross_company_match_long_chain(spark):
    # made-up chain: partner i shares a tax id with i+1 and an e-mail with i-1, 300 links long
    rows = [dict(id=i, source_company="kestrel", vat=f"T{i // 2}", email=f"e{(i + 1) // 2}@x.org", commercial_partner_id=i) for i in range(1, 302)]
    out = cross_company_customer_match(extract(spark, "res_partner", rows)).collect()
    assert {r.group_id for r in out} == {"kestrel:1"} and {r.group_size for r in out} == {301}
