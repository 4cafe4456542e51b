"""A declarative accounting cube: named hierarchies over the fact table.

A hierarchy names the fact column that holds its member key, a member table
(one row per leaf member, with the keys and labels of every level) and its
levels from the top down.  Trees (accounts, cost centres) are hierarchies
whose levels are replaced by the ancestor closure: a node's cells include all
of its descendants.  The cube answers:

* ``cells``    - sums at any mix of levels across hierarchies;
* ``subtotals``- every level of one hierarchy plus All;
* ``cross``    - chosen levels of several hierarchies in one grouping-sets pass;
* ``pivot``    - the members of one level laid out as columns;
* ``slice``    - a cube restricted to chosen members (subtrees included).

Facts are always summed per fact key first; members join those cells, never
the facts.  Facts whose key is missing from a hierarchy count only where that
hierarchy is not grouped (in All).
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import iso_year
from ledgerloom.operators.cube import (
    DIFF, SUM, blank_zero, cells as sum_cells, grouping_id_of, pivot_table, with_empty_member,
)
from ledgerloom.operators.facts import PLACEHOLDER_ID
from ledgerloom.plans import dimension_tables as dims
from ledgerloom.plans.fact_source import enriched
from ledgerloom.plans.hierarchies import account_tree, cost_centre_tree
from ledgerloom.sources.tables import ErpTables

ALL = "all"


@dataclass(frozen=True)
class Level:
    name: str
    key: str
    label: str | None = None


@dataclass
class Hierarchy:
    name: str
    fact_key: str
    members: DataFrame
    levels: list[Level] = field(default_factory=list)
    member_key: str = "member_key"
    default: int | None = None
    closure: DataFrame | None = None      # trees: ancestor_id, node_id

    def level(self, name: str) -> int:
        for i, lv in enumerate(self.levels):
            if lv.name == name:
                return i
        raise KeyError(f"{self.name} has no level {name!r}")


class Cube:
    """Facts (one row per posting with member keys and amounts) and their hierarchies."""

    def __init__(self, facts: DataFrame, hierarchies: list[Hierarchy]):
        self.facts = facts
        self.hierarchies = {h.name: h for h in hierarchies}

    def _fact_key(self, h: Hierarchy) -> Column:
        key = F.col(h.fact_key)
        if h.default is not None:
            key = F.coalesce(key, F.lit(h.default).cast("bigint"))
        return key.alias(f"_k_{h.name}")

    def _joined(self, names: list[str], how: str) -> DataFrame:
        """Facts summed per the fact keys of ``names``, joined to their member tables."""
        hs = [self.hierarchies[n] for n in names]
        out = sum_cells(self.facts, [self._fact_key(h) for h in hs])
        for h in hs:
            if h.closure is not None:
                anc = h.closure.select(F.col("node_id").alias(f"_k_{h.name}"),
                                       F.col("ancestor_id").alias(f"{h.name}_node"))
                labels = h.members.select(F.col(h.member_key).alias(f"{h.name}_node"),
                                          F.col(h.levels[0].label).alias(f"{h.name}_label"))
                out = out.join(anc, f"_k_{h.name}", how).join(labels, f"{h.name}_node", "left")
            else:
                cols = [F.col(h.member_key).alias(f"_k_{h.name}")]
                for lv in h.levels:
                    cols.append(F.col(lv.key).alias(f"{h.name}_{lv.name}"))
                    if lv.label:
                        cols.append(F.col(lv.label).alias(f"{h.name}_{lv.name}_label"))
                out = out.join(h.members.select(*cols), f"_k_{h.name}", how)
        return out

    def _level_columns(self, h: Hierarchy, level: str) -> tuple[list[str], list[str]]:
        if h.closure is not None:
            return [f"{h.name}_node"], [f"{h.name}_label"]
        depth = h.level(level)
        keys = [f"{h.name}_{lv.name}" for lv in h.levels[: depth + 1]]
        lv = h.levels[depth]
        return keys, [f"{h.name}_{lv.name}_label"] if lv.label else []

    def cells(self, spec: dict[str, str], open_balance: bool = True) -> DataFrame:
        """Credit, debit, balance (and open balance) at one level of each named hierarchy."""
        joined = self._joined(list(spec), "inner")
        keys, labels = [], []
        for name, level in spec.items():
            k, lab = self._level_columns(self.hierarchies[name], level)
            keys += k
            labels += lab
        out = joined.groupBy(*keys).agg(F.sum("credit").alias("credit"), F.sum("debit").alias("debit"),
                                        F.sum("postings").alias("postings"), *[F.max(c).alias(c) for c in labels])
        return _measures(out, open_balance)

    def cross(self, spec: dict[str, list[str]]) -> DataFrame:
        """All combinations of the listed levels (``'all'`` included) in one aggregation.

        Each output row names its level per hierarchy in ``<hierarchy>_level``.
        """
        names = list(spec)
        for name in names:
            if self.hierarchies[name].closure is not None and ALL in spec[name]:
                raise ValueError(f"tree {name!r} can only be crossed at its node level: its All would "
                                 "count each fact once per ancestor; use subtotals() for a tree's All")
        joined = with_empty_member(self._joined(names, "left"))
        all_keys, options = [], []
        for name in names:
            h = self.hierarchies[name]
            per = []
            for level in spec[name]:
                per.append((level, [] if level == ALL else self._level_columns(h, level)[0]))
            all_keys += [f"{name}_{lv.name}" for lv in h.levels] if h.closure is None else [f"{name}_node"]
            options.append(per)
        all_keys = list(dict.fromkeys(all_keys))
        sets, tags = [], {}
        for combo in itertools.product(*options):
            grouped = [k for _, ks in combo for k in ks]
            sets.append(grouped)
            tags[grouping_id_of(grouped, all_keys)] = [lvl for lvl, _ in combo]
        rolled = joined.groupingSets(sets, *all_keys).agg(
            F.sum("credit").alias("credit"), F.sum("debit").alias("debit"), F.sum("postings").alias("postings"),
            F.grouping_id(*all_keys).alias("_gid"))
        keep = F.lit(False)
        level_cols = {n: F.lit(None).cast("string") for n in names}
        for gid, levels in tags.items():
            known = F.lit(True)
            for name, level in zip(names, levels):
                level_cols[name] = F.when(F.col("_gid") == gid, F.lit(level)).otherwise(level_cols[name])
                if level != ALL:
                    for k in self._level_columns(self.hierarchies[name], level)[0]:
                        known = known & F.col(k).isNotNull()
            keep = keep | ((F.col("_gid") == gid) & known)
        out = rolled.where(keep).select(*[c.alias(f"{n}_level") for n, c in level_cols.items()], *all_keys,
                                        "credit", "debit", "postings")
        return _measures(out, open_balance=False)

    def subtotals(self, name: str) -> DataFrame:
        """Every level of one hierarchy and All (for a tree: every node's subtree and All)."""
        h = self.hierarchies[name]
        if h.closure is None:
            return self.cross({name: [ALL] + [lv.name for lv in h.levels]})
        nodes = self.cross({name: [h.levels[0].name]})
        total = with_empty_member(sum_cells(self.facts, [])).agg(
            F.sum("credit").alias("credit"), F.sum("debit").alias("debit"), F.sum("postings").alias("postings"))
        total = _measures(total, open_balance=False).select(
            F.lit(ALL).alias(f"{name}_level"), F.lit(None).cast("bigint").alias(f"{name}_node"),
            "credit", "debit", "postings", "balance")
        return nodes.unionByName(total)

    def pivot(self, rows: dict[str, str], column: tuple[str, str], members: list, names: list[str] | None = None,
              total: str | None = "total") -> DataFrame:
        """Balances with the given members of one level as columns (NULL where a cell is empty)."""
        col_name, col_level = column
        spec = dict(rows)
        spec[col_name] = col_level
        base = self.cells(spec, open_balance=False)
        key = self._level_columns(self.hierarchies[col_name], col_level)[0][-1]
        row_cols = [c for n, lv in rows.items() for c in self._level_columns(self.hierarchies[n], lv)[0]]
        names = names or [f"{col_name}_{m}" for m in members]
        return pivot_table(base, row_cols, key, members, F.col("balance"), names, total=total)

    def members(self, name: str, level: str) -> DataFrame:
        """The distinct key paths of one level (its members), with or without facts."""
        h = self.hierarchies[name]
        keys = self._level_columns(h, level)[0]
        if h.closure is not None:
            return h.members.select(F.col(h.member_key).alias(keys[0])).distinct()
        cols = [F.col(lv.key).alias(f"{name}_{lv.name}") for lv in h.levels]
        return h.members.select(*cols).select(*keys).distinct()

    def dense(self, a: tuple[str, str], b: tuple[str, str], non_empty: bool = False) -> DataFrame:
        """Every member of level ``a`` crossed with every member of level ``b``.

        Cells without facts keep NULL measures and 0 postings; ``non_empty``
        drops them.  The second level's members (a bounded member list) are
        spread next to each member of the first without a join.
        """
        left, right = self.members(*a), self.members(*b)
        right_keys = right.columns
        grid = left.withColumn("_b", F.explode(right.agg(F.collect_set(F.struct(*right_keys))).scalar()))
        grid = grid.select(*left.columns, *[F.col(f"_b.{k}").alias(k) for k in right_keys])
        filled = self.cells({a[0]: a[1], b[0]: b[1]}, open_balance=False)
        out = grid.join(filled.select(*left.columns, *right_keys, "postings", "credit", "debit", "balance"),
                        [*left.columns, *right_keys], "left")
        out = out.withColumn("postings", F.coalesce("postings", F.lit(0)).cast("bigint"))
        return out.where(F.col("postings") > 0) if non_empty else out

    def slice(self, name: str, level: str, keys: list) -> Cube:
        """The cube restricted to facts under the given members (subtrees included)."""
        h = self.hierarchies[name]
        if h.closure is not None:
            chosen = (h.closure.where(F.col("ancestor_id").isin(keys)).select(F.col("node_id").alias("_m")).distinct())
        else:
            chosen = h.members.where(F.col(h.levels[h.level(level)].key).isin(keys)).select(
                F.col(h.member_key).alias("_m"))
        key = self._fact_key(h)
        facts = self.facts.join(chosen, key == F.col("_m"), "left_semi")
        return Cube(facts, list(self.hierarchies.values()))


def _measures(df: DataFrame, open_balance: bool) -> DataFrame:
    out = (df.withColumn("credit", F.col("credit").cast(SUM)).withColumn("debit", F.col("debit").cast(SUM))
           .withColumn("balance", (F.col("credit") - F.col("debit")).cast(DIFF))
           .withColumn("postings", F.col("postings").cast("bigint")))
    return out.withColumn("open_balance", blank_zero(F.col("balance"))) if open_balance else out


FACT_COLUMNS = ["fact_acct_id", "ad_table_id", "account_id", "c_period_id", "c_bpartner_id", "m_product_id",
                "c_activity_id", "c_payment_id", "c_invoice_id", "c_invoiceline_id", "c_allocationline_id",
                "c_bankstatementline_id", "m_inoutline_id", "m_movementline_id", "status_key", "date_acct",
                "amtacctcr", "amtacctdr"]


def ledger_cube(tables: ErpTables, store_root: str | None = None) -> Cube:
    """The accounting cube over enriched facts (derived, or read from a fact table) with its hierarchies."""
    facts = enriched(tables, FACT_COLUMNS, store_root)
    days = facts.select(F.col("date_acct").alias("member_key")).distinct()
    d = F.col("member_key")
    dates = days.select(d, F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
                        F.weekofyear(d).alias("week"), iso_year(d).alias("iso_year"))
    acc, cc = account_tree(tables), cost_centre_tree(tables)
    inv = dims.invoice_dimension.on_tables(tables)
    h = [
        Hierarchy("product", "m_product_id", dims.product_dimension.on_tables(tables).withColumnRenamed(
            "m_product_id", "member_key"),
            [Level("category", "m_product_category_id", "category_label"), Level("product", "member_key", "product_label")]),
        Hierarchy("partner", "c_bpartner_id", dims.partner_dimension.on_tables(tables).withColumnRenamed(
            "c_bpartner_id", "member_key"),
            [Level("group", "c_bp_group_id", "group_label"), Level("partner", "member_key", "partner_label")],
            default=PLACEHOLDER_ID),
        Hierarchy("period", "c_period_id", dims.period_dimension.on_tables(tables).withColumnRenamed(
            "c_period_id", "member_key"),
            [Level("year", "c_year_id", "year_label"), Level("period", "member_key", "period_label")]),
        Hierarchy("date", "date_acct", dates,
                  [Level("year", "year"), Level("month", "month"), Level("day", "day")]),
        Hierarchy("week", "date_acct", dates, [Level("year", "year"), Level("week", "week")]),
        Hierarchy("status", "status_key", dims.status_dimension.on_tables(tables).withColumnRenamed(
            "ad_ref_list_id", "member_key"), [Level("status", "member_key", "label")]),
        Hierarchy("invoice", "c_invoice_id", inv.withColumnRenamed("c_invoice_id", "member_key"),
                  [Level("invoice", "member_key", "label")]),
        Hierarchy("payment", "c_payment_id", dims.payment_dimension.on_tables(tables).withColumnRenamed(
            "c_payment_id", "member_key"), [Level("payment", "member_key", "label")]),
        Hierarchy("allocation", "c_allocationline_id", dims.allocation_dimension.on_tables(tables).withColumnRenamed(
            "c_allocationline_id", "member_key"),
            [Level("header", "c_allocationhdr_id", "header_label"), Level("line", "member_key", "line_label")]),
        Hierarchy("bank_line", "c_bankstatementline_id", dims.bank_line_dimension.on_tables(tables).withColumnRenamed(
            "c_bankstatementline_id", "member_key"),
            [Level("statement", "c_bankstatement_id", "statement_label"), Level("line", "member_key", "line_label")]),
        Hierarchy("invoice_line", "c_invoiceline_id", dims.invoice_line_dimension.on_tables(tables).withColumnRenamed(
            "c_invoiceline_id", "member_key"),
            [Level("invoice", "c_invoice_id", "invoice_label"), Level("line", "member_key", "line_label")]),
        Hierarchy("shipment_line", "m_inoutline_id", dims.shipment_line_dimension.on_tables(tables).withColumnRenamed(
            "m_inoutline_id", "member_key"),
            [Level("shipment", "m_inout_id", "document_label"), Level("line", "member_key", "line_label")]),
        Hierarchy("movement_line", "m_movementline_id", dims.movement_line_dimension.on_tables(tables)
                  .withColumnRenamed("m_movementline_id", "member_key"),
                  [Level("movement", "m_movement_id", "document_label"), Level("line", "member_key", "line_label")]),
        Hierarchy("document_type", "ad_table_id", dims.document_type_dimension.on_tables(tables).withColumnRenamed(
            "ad_table_id", "member_key"), [Level("type", "member_key", "label")]),
        Hierarchy("account", "account_id", acc.nodes.withColumnRenamed("node_id", "member_key"),
                  [Level("node", "member_key", "label")], closure=acc.closure),
        Hierarchy("cost_centre", "c_activity_id", cc.nodes.withColumnRenamed("node_id", "member_key"),
                  [Level("node", "member_key", "label")], closure=cc.closure),
    ]
    return Cube(facts, h)


