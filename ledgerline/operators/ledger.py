"""The ledger tree: membership edges, closure, balances per chart node, statements.

Sets contain sets and accounts; a member can sit under several parents
(diamonds). The closure is computed in two parts so that the large side,
the account edges, is joined only once:

1. the set-to-set graph (the chart of accounts: small, and it grows with
   the chart, not with the business) is closed level by level, keeping
   per level and per (ancestor, set) only the best path, and failing on a
   cycle;
2. every edge is then joined once to that closure on its parent set.

Balances are signed by each account's normal side and summed per
ancestor set, each account once per ancestor however many routes lead to
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_schemas as js
from ledgerline.functions.money import LEDGER
from ledgerline.operators.versioning import latest_per_key
from ledgerline.sources.warehouse import publish_and_read

class LedgerCycleError(ValueError):
    """The set-to-set membership graph contains a cycle."""


def ledger_edges(members: DataFrame) -> DataFrame:
    """Distinct (set, member, type) edges across all loads; roots and NULL members dropped."""
    return (members.filter(F.col("account_set_id").isNotNull() & F.col("member_id").isNotNull())
            .select("account_set_id", "member_id", "member_type").distinct())


def _best(path: Column) -> Column:
    """Ordering key for routes: longer first, then the lexicographically greatest path."""
    return F.struct(F.size(path).alias("depth"), path.alias("path"))


def set_closure(edges: DataFrame) -> DataFrame:
    """(ancestor, set, path) for every set reachable through set-to-set edges.

    Only inner nodes (members that hold members themselves) are walked. Each
    round joins the routes found so far with each other, which doubles the
    length they reach, and keeps the greatest path per (ancestor, set): a chain
    of 1,000 sets takes ten rounds. A set that reaches itself raises
    ``LedgerCycleError``. Every round is written to the shared work folder,
    which bounds the plan and survives lost executors.
    """
    spark = edges.sparkSession
    parents = edges.select(F.col("account_set_id").alias("_inner")).distinct()
    routes = (edges.join(parents, edges.member_id == parents._inner, "left_semi")
              .select(F.col("account_set_id").alias("ancestor_set_id"), F.col("member_id").alias("set_id"),
                      F.array("account_set_id").alias("path")).distinct())
    reach = 1
    while True:
        routes = publish_and_read(spark, routes, "set_routes")
        longest, cyclic = routes.agg(F.max(F.size("path")), F.max(F.when(F.col("ancestor_set_id") == F.col("set_id"),
                                                                         F.col("set_id")))).first()
        if cyclic is not None:
            raise LedgerCycleError(f"ledger set {cyclic} is its own ancestor")
        if longest is None or longest < reach:
            return routes
        further = routes.select(F.col("ancestor_set_id").alias("_from"), F.col("set_id").alias("_to"), F.col("path").alias("_rest"))
        joined = (routes.join(further, F.col("set_id") == F.col("_from"))
                  .select("ancestor_set_id", F.col("_to").alias("set_id"), F.concat("path", "_rest").alias("path")))
        routes = (routes.unionByName(joined).groupBy("ancestor_set_id", "set_id").agg(F.max(_best(F.col("path"))).alias("_b"))
                  .select("ancestor_set_id", "set_id", "_b.path"))
        reach *= 2


def hierarchy_closure(edges: DataFrame) -> DataFrame:
    """Every (ancestor set, member, type) reachable by one or more edges, once, with its longest path.

    ``path`` runs from the ancestor to the member's parent, both included;
    among equally long routes the lexicographically greatest wins.
    """
    via = set_closure(edges)
    direct = edges.select("account_set_id", "member_id", "member_type",
                          F.array("account_set_id").alias("path"))
    routed = (edges.join(via, edges.account_set_id == via.set_id)
              .select(via.ancestor_set_id.alias("account_set_id"), "member_id", "member_type",
                      F.concat(via.path, F.array(edges.account_set_id)).alias("path")))
    candidates = direct.unionByName(routed)
    best = candidates.groupBy("account_set_id", "member_id", "member_type").agg(
        F.max(_best(F.col("path"))).alias("_b"))
    return best.select(
        F.col("account_set_id").alias("ancestor_set_id"), "member_id", "member_type",
        F.col("_b.path").alias("path"), F.col("_b.depth").cast("int").alias("depth"))


def set_names(members: DataFrame) -> DataFrame:
    """(set_id, name): the smallest non-null name given to each set."""
    return (members.filter((F.col("member_type") == "AccountSet") & F.col("member_name").isNotNull())
            .groupBy(F.col("member_id").alias("set_id")).agg(F.min("member_name").alias("name")))


def hierarchy_paths(closure: DataFrame, members: DataFrame) -> DataFrame:
    """Set names along each closure path, in order, joined by ``:``; unnamed sets are skipped."""
    key = ["ancestor_set_id", "member_id", "member_type"]
    steps = closure.select(*key, F.posexplode("path").alias("pos", "set_id"))
    named = steps.join(set_names(members), "set_id")
    return (named.groupBy(*key)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_n"))
            .select(*key, F.array_join(F.transform("_n", lambda s: s["name"]), ":").alias("path_names")))


# The order that decides which snapshot of an account is its newest.
NEWEST_SNAPSHOT = ["recorded_at DESC NULLS LAST", "version DESC NULLS LAST", "_row_id DESC NULLS LAST"]


def balance_snapshots(balance_history: DataFrame) -> DataFrame:
    """Settled debit and credit totals of every snapshot, read from the values JSON.

    Rows whose JSON does not parse or names no account are dropped.
    """
    # Spark would move a filter on a plain column below it and parse every row twice; it can't pass an explode.
    parsed = balance_history.select("version", "recorded_at", "_row_id",
                                    F.explode_outer(F.array(js.parse("values", js.BALANCE_VALUES))).alias("_v"))
    return parsed.filter(F.col("_v.account_id").isNotNull()).select(
        F.col("_v.account_id").alias("account_id"), F.col("_v.currency").alias("currency"),
        F.col("_v.settled.dr_balance").cast(LEDGER).alias("dr_balance"),
        F.col("_v.settled.cr_balance").cast(LEDGER).alias("cr_balance"),
        "version", "recorded_at", "_row_id")


def account_balances(balance_history: DataFrame) -> DataFrame:
    """Newest settled debit and credit per (account, currency).

    Newest = latest recorded_at, then highest version, then largest _row_id.
    """
    return latest_per_key(balance_snapshots(balance_history), ["account_id", "currency"], NEWEST_SNAPSHOT).drop("_row_id")


def normal_sides(members: DataFrame) -> DataFrame:
    """(account_id, normal_balance_type): the smallest non-null side recorded for each member."""
    return (members.filter(F.col("normal_balance_type").isNotNull())
            .groupBy(F.col("member_id").alias("account_id"))
            .agg(F.min("normal_balance_type").alias("normal_balance_type")))


def signed_balance() -> Column:
    """Debit and credit totals as one balance by the account's normal side; 0 where a total or the side is missing."""
    side = F.col("normal_balance_type")
    signed = (F.when(side == "credit", F.col("cr_balance") - F.col("dr_balance"))
              .when(side == "debit", F.col("dr_balance") - F.col("cr_balance")))
    return F.coalesce(signed, F.lit(0)).cast(LEDGER)


def member_balances(closure: DataFrame, members: DataFrame, balances: DataFrame,
                    currency: str = "USD") -> DataFrame:
    """Each account under each set with its balance in one currency, signed by its normal side."""
    acc = closure.filter(F.col("member_type") == "Account").select(
        "ancestor_set_id", F.col("member_id").alias("account_id"))
    bal = balances.filter(F.col("currency") == currency).select("account_id", "dr_balance", "cr_balance")
    return (acc.join(normal_sides(members), "account_id", "left")
            .join(bal, "account_id", "left")
            .select("ancestor_set_id", "account_id", "normal_balance_type",
                    signed_balance().alias("balance")))


def coded_sets(members: DataFrame) -> DataFrame:
    """(set_id, code, name) for every set that carries a chart code (smallest code and name)."""
    return (members.filter((F.col("member_type") == "AccountSet") & F.col("member_code").isNotNull())
            .groupBy(F.col("member_id").alias("set_id"))
            .agg(F.min("member_code").alias("code"), F.min("member_name").alias("name")))


def chart_balances(members: DataFrame, balances_by_member: DataFrame) -> DataFrame:
    """Balance of every coded set: the sum of its descendant accounts' balances, 0 if none."""
    sums = balances_by_member.groupBy(F.col("ancestor_set_id").alias("set_id")).agg(
        F.sum("balance").alias("_sum"))
    return (coded_sets(members).join(sums, "set_id", "left")
            .select("set_id", "code", "name", F.coalesce("_sum", F.lit(0)).cast(LEDGER).alias("balance")))


def trial_balance(chart: DataFrame) -> DataFrame:
    """Accounting file 1: last ten characters of the code, cleaned upper-case name cut to 80."""
    cleaned = F.regexp_replace(F.col("name"), '[&<>"]', "_")
    return chart.select(
        "set_id",
        F.when(F.char_length("code") > 10, F.expr("substring(code, -10, 10)")).otherwise(F.col("code"))
        .alias("code_10"),
        F.upper(F.substring(cleaned, 1, 80)).alias("name_80"),
        "balance")


def code_totals(chart: DataFrame, code_column: str = "code") -> DataFrame:
    """(code, balance): balances of all chart nodes sharing a code, summed."""
    return chart.groupBy(F.col(code_column).alias("code")).agg(F.sum("balance").alias("_code_balance"))


def statement_lines(chart: DataFrame, lines: DataFrame, code_column: str = "code") -> DataFrame:
    """Per line: the total of chart balances whose code is in the line's list (exact match).

    A code listed twice counts once; an empty or NULL list, or no match, gives 0.
    """
    exploded = lines.select("line_no", F.explode_outer(F.array_distinct("codes")).alias("code"))
    return (exploded.join(code_totals(chart, code_column), "code", "left")
            .groupBy("line_no")
            .agg(F.coalesce(F.sum("_code_balance"), F.lit(0)).cast(LEDGER).alias("total")))


def liquidity_terms(chart: DataFrame, lines: DataFrame, coefficients: DataFrame | None = None) -> DataFrame:
    """One detail row per listed code (repeats included) with the balance of that code, 0 if none.

    ``side`` is ``add`` or ``subtract``; ``coefficient`` defaults to 1 and
    ``sign`` is +1 or -1. Whether they are applied is the caller's choice.
    """
    add = lines.select("line_no", F.lit("add").alias("side"),
                       F.posexplode("add_codes").alias("position", "code"))
    sub = lines.select("line_no", F.lit("subtract").alias("side"),
                       F.posexplode("sub_codes").alias("position", "code"))
    terms = add.unionByName(sub).join(code_totals(chart), "code", "left")
    if coefficients is not None:
        terms = terms.join(coefficients.select(F.col("account_code").alias("code"), "coefficient"), "code", "left")
    else:
        terms = terms.withColumn("coefficient", F.lit(None).cast("decimal(5,2)"))
    return terms.select(
        "line_no", "side", "position", "code",
        F.coalesce("_code_balance", F.lit(0)).cast(LEDGER).alias("balance"),
        F.coalesce("coefficient", F.lit(1)).cast("decimal(5,2)").alias("coefficient"),
        F.when(F.col("side") == "add", F.lit(1)).otherwise(F.lit(-1)).alias("sign"))


def liquidity_totals(terms: DataFrame, weighted: bool = False) -> DataFrame:
    """Per line: number of terms and their total.

    By default every term is added as it is, subtract-list terms included
    (the filing's established figures); ``weighted=True`` applies each
    term's sign and coefficient instead.
    """
    value = (F.col("balance") * F.col("coefficient") * F.col("sign")) if weighted else F.col("balance")
    return terms.groupBy("line_no").agg(
        F.count(F.lit(1)).alias("term_count"), F.sum(value).cast(LEDGER).alias("total"))


def chart_of_accounts(members: DataFrame, closure: DataFrame) -> DataFrame:
    """Each coded set with its code in plain, dotted and spaced forms, its name and its parent.

    Code sections come from the chart itself: each coded ancestor whose code
    is a prefix of the set's code contributes the next section, so ``1101``
    under ``11`` under ``1`` reads ``1.1.01`` and ``1 1 01``.
    """
    coded = coded_sets(members)
    anc = coded.select(F.col("set_id").alias("ancestor_set_id"), F.col("code").alias("_anc_code"))
    chain = (closure.filter(F.col("member_type") == "AccountSet")
             .select("ancestor_set_id", F.col("member_id").alias("set_id"))
             .join(anc, "ancestor_set_id")
             .join(coded.select("set_id", "code"), "set_id")
             .filter(F.col("code").startswith(F.col("_anc_code")) & (F.col("code") != F.col("_anc_code")))
             .groupBy("set_id")
             .agg(F.array_sort(F.collect_set(F.struct(F.char_length("_anc_code").alias("n"),
                                                      F.col("_anc_code").alias("c")))).alias("_chain")))
    parents = (members.filter(F.col("member_type") == "AccountSet")
               .groupBy(F.col("member_id").alias("set_id"))
               .agg(F.min("account_set_id").alias("parent_set_id")))
    out = coded.join(chain, "set_id", "left").join(parents, "set_id", "left")
    prefixes = F.coalesce(F.transform("_chain", lambda s: s["c"]), F.array().cast("array<string>"))
    full = F.concat(F.array(F.lit("")), prefixes, F.array(F.col("code")))
    sections = F.filter(
        F.transform(F.sequence(F.lit(2), F.size(full)),
                    lambda i: F.substring(F.element_at(full, i), F.char_length(F.element_at(full, i - 1)) + 1,
                                          1_000_000)),
        lambda s: s != F.lit(""))
    out = out.withColumn("_sections", sections)
    parent_codes = coded.select(F.col("set_id").alias("parent_set_id"), F.col("code").alias("parent_code"))
    return out.join(parent_codes, "parent_set_id", "left").select(
        "set_id", "code",
        F.array_join("_sections", ".").alias("dotted_code"),
        F.array_join("_sections", " ").alias("spaced_code"),
        "name", "parent_set_id", "parent_code")
