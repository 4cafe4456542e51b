"""Blocks of printed documents: first-row picks, preferred addresses, attribute text.

All of them work on every document at once: a pick is a window over one
document's (or partner's) candidate rows, never a per-document query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.labels import address_line, blank_if_null, hide_placeholder

# Attribute codes of a product's brand and origin, in printed order.
BRAND = 1000015
ORIGIN = 1000001
ATTRIBUTE_CODES = (BRAND, ORIGIN)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key in the given order (ties broken by the order's last column)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def flag_first(flag: str) -> Column:
    """Sort key putting rows whose ``flag`` is ``Y`` first."""
    return F.when(F.col(flag) == "Y", 0).otherwise(1)


def preferred_billing_location(locations: DataFrame) -> DataFrame:
    """One location per partner: default bill-to first, then bill-to, then lowest id."""
    return first_by(locations, ["c_bpartner_id"],
                    [flag_first("isbilltodefault"), flag_first("isbillto"), F.col("c_bpartner_location_id")])


def preferred_org_address(locations: DataFrame) -> DataFrame:
    """One location per partner ranked bill-to, default bill-to, ship-to, default ship-to, then id."""
    return first_by(locations, ["c_bpartner_id"],
                    [flag_first("isbillto"), flag_first("isbilltodefault"), flag_first("isshipto"),
                     flag_first("isshiptodefault"), F.col("c_bpartner_location_id")])


def attribute_text(attributes: DataFrame, set_col: str = "m_attributesetinstance_id",
                   codes: Sequence[int] = ATTRIBUTE_CODES) -> DataFrame:
    """Values of the chosen attribute codes per attribute set, joined with ``', '``.

    Values keep repeats and skip NULLs; they are ordered by the position of
    their code in ``codes``, then by value.  A set whose chosen values are
    all NULL gets NULL (not an empty text).  Set 0 means "no attributes" and
    never gets a text.
    """
    rank = F.array_position(F.array(*[F.lit(c).cast("bigint") for c in codes]), F.col("at_value").cast("bigint"))
    chosen = attributes.where(F.col("at_value").cast("bigint").isin(*codes) & F.col("ai_value").isNotNull()
                              & (F.col(set_col) != 0))
    grouped = chosen.groupBy(set_col).agg(
        F.sort_array(F.collect_list(F.struct(rank.alias("r"), F.col("ai_value").alias("v")))).alias("_vals"))
    return grouped.select(set_col, F.array_join(F.transform("_vals", lambda s: s["v"]), ", ").alias("attributes"))


def chosen_attributes(attributes: Column, codes: Sequence[int] = ATTRIBUTE_CODES) -> Column:
    """The text of :func:`attribute_text` for a line that carries its attributes as a list."""
    per_code = [F.array_sort(F.transform(F.filter(attributes, lambda a: (a["at_value"] == str(code))
                                                  & a["ai_value"].isNotNull()), lambda a: a["ai_value"]))
                for code in codes]
    return F.nullif(F.array_join(F.concat(*per_code), ", "), F.lit(""))


def footer_lines(org_partner: DataFrame, locations: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Footer of each organisation: address line and its active bank account.

    ``org_partner``: ``ad_org_id``, ``c_bpartner_id``, ``name``.  The address
    is the partner's preferred location; the bank account (with ``bank_name``
    and ``swiftcode``) is the active one with the lowest id.  Empty bank
    fields are hidden.
    """
    loc = preferred_org_address(locations).select("c_bpartner_id", "address1", "postal", "city")
    acct = first_by(bank_accounts.where(F.col("isactive") == "Y"), ["c_bpartner_id"], [F.col("c_bp_bankaccount_id")])
    out = org_partner.join(loc, "c_bpartner_id", "left").join(acct, "c_bpartner_id", "left")
    return out.select(
        "ad_org_id", address_line(F.col("name"), F.col("address1"), F.col("postal"), F.col("city")).alias("address_line"),
        hide_placeholder(F.col("bank_name"), "").alias("bank_name"),
        hide_placeholder(F.col("swiftcode"), "").alias("swift"),
        hide_placeholder(F.col("accountno"), "").alias("account_no"),
        hide_placeholder(F.col("iban"), "").alias("iban"))


def letterheads(org_partner: DataFrame, locations: DataFrame) -> DataFrame:
    """Letterhead of each organisation: name and preferred address, NULLs shown as blanks."""
    loc = preferred_org_address(locations).select("c_bpartner_id", "address1", "postal", "city")
    out = org_partner.join(loc, "c_bpartner_id", "left")
    return out.select("ad_org_id", blank_if_null("name").alias("name"), blank_if_null("address1").alias("address1"),
                      blank_if_null("postal", " ").alias("postal"), blank_if_null("city").alias("city"))


def org_contact_blocks(orgs: DataFrame, locations: DataFrame) -> DataFrame:
    """Contact block of each organisation: name, address, tax id, phone, fax, postal code, city, e-mail.

    ``orgs``: ``ad_org_id``, ``c_bpartner_id``, ``name``, ``taxid``,
    ``phone``, ``fax``, ``email``.  A phone or fax of ``-`` and an empty tax
    id are hidden.
    """
    loc = preferred_org_address(locations).select("c_bpartner_id", "address1", "postal", "city")
    return orgs.join(loc, "c_bpartner_id", "left").select(
        "ad_org_id", "name", F.col("address1").alias("address"), hide_placeholder(F.col("taxid"), "").alias("vataxid"),
        hide_placeholder(F.col("phone"), "-").alias("phone"), hide_placeholder(F.col("fax"), "-").alias("fax"),
        "postal", "city", "email")
