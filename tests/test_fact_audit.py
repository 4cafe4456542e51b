"""Audit, reconciliation, cube requests and member lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.accounting_facts import accounting_facts
from ledgerloom.plans.cube_requests import REQUEST_KEYS, answer_requests
from ledgerloom.plans.fact_audit import fact_drift, reconcile_payments_with_bank
from ledgerloom.plans.hierarchy_members import hierarchy_members_ordered
from ledgerloom.plans.sql import reference_sql
from ledgerloom.sources.tables import ErpTables
from tests.oracle import assert_same, duck


def test_audit_lists_each_differing_value(spark, tiny):
    tables = ErpTables(spark, tiny)
    facts = accounting_facts(tables)
    lost, wrong = [r[0] for r in facts.select("fact_acct_id").orderBy("fact_acct_id").limit(2).collect()]
    stored = facts.where(F.col("fact_acct_id") != lost).withColumn(
        "docstatus", F.when(F.col("fact_acct_id") == wrong, "??").otherwise(F.col("docstatus")))
    rows = fact_drift(tables, stored).collect()
    assert [(r.column_name, r.stored) for r in rows if r.fact_acct_id == wrong] == [("docstatus", "??")]
    assert {r.stored for r in rows if r.fact_acct_id == lost} == {None} and {r.fact_acct_id for r in rows} == {lost, wrong}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_open_payments_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = reconcile_payments_with_bank(spark, root)
    assert_same(out, duck(root), reference_sql("reconcile_payments_with_bank"))
    parts = [F.coalesce(c, F.lit(0)) for c in ("payment_balance", "allocation_balance", "bank_balance")]
    assert out.where(F.col("open_balance") != parts[0] + parts[1] + parts[2]).isEmpty()


class Chart(ErpTables):
    """A made-up ledger of six postings: accounts 1 over 2 over 3, centres A over A.1, two partner groups."""

    def __init__(self, spark, root):
        super().__init__(spark, root)

        def made_up(name, **columns):
            cases = len(next(iter(columns.values())))
            blank = ErpTables(spark, root).table(name)
            rows = spark.range(cases).select(F.col("id").alias("_n"))
            pick = lambda values, kind: F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("_n").cast("int") + 1)
            return rows.select(*[(pick(columns[f.name], f.dataType) if f.name in columns else F.lit(None).cast(f.dataType))
                                 .alias(f.name) for f in blank.schema])

        self.c_elementvalue = made_up("c_elementvalue", c_elementvalue_id=[1, 2, 3], parent_id=[0, 1, 2], value=["1", "2", "3"])
        self.c_activity = made_up("c_activity", c_activity_id=[7, 8], value=["A", "A.1"])
        self.c_bpartner = made_up("c_bpartner", c_bpartner_id=[100, 101], c_bp_group_id=[20, 21])
        self.m_product = made_up("m_product", m_product_id=[5], m_product_category_id=[50])
        self.c_period = made_up("c_period", c_period_id=[1, 2], c_year_id=[2024, 2025])
        self.fact_acct = made_up(
            "fact_acct", fact_acct_id=[1, 2, 3, 4, 5, 6], account_id=[1, 2, 3, 3, 99, 3], c_activity_id=[7, 8, None, 8, 8, 8],
            c_bpartner_id=[None, 101, 101, 101, 101, 777], m_product_id=[5, 5, 5, None, 5, 5], c_period_id=[1, 1, 2, 2, 1, 1],
            amtacctcr=[1, 2, 4, 8, 16, 32], amtacctdr=[0, 0, 0, 0, 0, 1]).unionByName(
            ErpTables(spark, root).table("fact_acct").limit(0))


def test_requests_are_answered_together(spark, tiny):
    cases = [
        ((1, None, None, None, None), 47), ((2, None, None, None, None), 46), ((3, None, 21, None, None), 12),
        ((1, None, 20, None, 2024), 1), ((None, 7, None, None, None), 59), ((2, 8, None, None, None), 42),
        ((None, 8, None, 50, 2024), 50), ((None, None, None, None, None), 63), ((3, None, 20, None, None), None),
        ((42, None, None, None, None), None), ((1, None, None, None, None), 47)]
    asked = spark.createDataFrame([(*keys, i) for i, (keys, _) in enumerate(cases)],
                                  ", ".join(f"{k} long" for k in REQUEST_KEYS) + ", number int")
    tables = Chart(spark, tiny)
    answers = {r.number: r for r in answer_requests(tables, asked).collect()}
    assert {n: None if r.credit is None else int(r.credit) for n, r in answers.items()} == {i: c for i, (_, c) in enumerate(cases)}
    assert answers[7].balance == 62
    assert answer_requests(tables, asked.limit(0)).collect() == []


def test_members_are_listed_before_their_subtrees(spark, odd):
    rows = hierarchy_members_ordered(spark, odd).collect()
    lists: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.hierarchy, r.position)):
        lists.setdefault(r.hierarchy, []).append(r)
    assert len(lists) == 16
    for members in lists.values():
        assert [m.position for m in members] == list(range(1, len(members) + 1)) and members[0].depth == 0
        assert all(b.depth <= a.depth + 1 for a, b in zip(members, members[1:]))
    partners = {str(r.c_bpartner_id): r for r in ErpTables(spark, odd).c_bpartner.collect()}
    groups = {str(r.c_bp_group_id): r for r in partners.values()}
    expected = []
    for group in sorted(groups, key=lambda g: (groups[g].group_value.encode(), int(g))):
        inside = [p for p in partners if str(partners[p].c_bp_group_id) == group]
        expected += [group, *sorted(inside, key=lambda p: (partners[p].value.encode(), int(p)))]
    assert [m.member for m in lists["partner"]] == expected
    accounts = {r.c_elementvalue_id: r for r in ErpTables(spark, odd).c_elementvalue.collect()}

    def below(parent):
        nodes = [a for a, r in accounts.items() if (r.parent_id if r.parent_id in accounts else None) == parent]
        return [m for a in sorted(nodes, key=lambda a: (accounts[a].value.encode(), a)) for m in [str(a), *below(a)]]
    assert [m.member for m in lists["account"]] == below(None)
