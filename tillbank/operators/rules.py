"""Classification by ordered regular-expression rules.

Rule tables are small dimensions. They are read once on the driver (behind a
size check) and folded into one CASE expression per output, so every fact
row is classified inside whole-stage code generation without a join or a
shuffle. Identical ``rlike`` terms in the two chains are evaluated once
thanks to common-subexpression elimination.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbank.functions.regex import anchored, matches_at_start
from tillbank.session import collect_dimension


@dataclass(frozen=True)
class TenderRule:
    id: int
    type_id: str | None
    pattern: str
    payment_interval: int | None


@dataclass(frozen=True)
class EntryRule:
    id: int
    type_id: str | None
    pattern: str | None
    value_pattern: str


def tender_rules(rules: DataFrame) -> list[TenderRule]:
    """Tender rules in the order they are tried (ascending id)."""
    rows = collect_dimension(rules.select("id", "type_id", "pattern", "payment_interval"), "tender rule table")
    out = [TenderRule(r.id, r.type_id, r.pattern, r.payment_interval) for r in rows]
    return sorted(out, key=lambda r: r.id)


def entry_rules(rules: DataFrame) -> list[EntryRule]:
    """Entry rules from highest to lowest priority.

    A rule with a non-empty pattern ranks above one without; then the
    greatest pattern in binary order; then the greatest id.
    """
    rows = collect_dimension(rules.select("id", "type_id", "pattern", "value_pattern"), "entry rule table")
    out = [EntryRule(r.id, r.type_id, r.pattern, r.value_pattern) for r in rows]

    def priority(r: EntryRule):
        has_text = r.pattern is not None and r.pattern != ""
        return (has_text, r.pattern is not None, (r.pattern or "").encode("utf-8"), r.id)

    return sorted(out, key=priority, reverse=True)


def changed_rules(stored: DataFrame, changes: list[dict]) -> DataFrame:
    """The rule table after ``changes``: each replaces the rule of its id or, without one, gets an id above all others."""
    last = max(stored.agg(F.max("id")).first()[0] or 0, *[c.get("id") or 0 for c in changes], 0)
    rows = []
    for change in changes:
        if change.get("id") is None:
            last += 1
        rows.append(tuple({"id": last, **{k: v for k, v in change.items() if v is not None}}.get(c) for c in stored.columns))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    new = stored.sparkSession.createDataFrame(rows, schema)
    kept = stored.where(~F.col("id").isin([r[stored.columns.index("id")] for r in rows]))
    return kept.unionByName(new)


def _first_match(cases: list[tuple[Column, Column]], otherwise: Column | None = None) -> Column:
    """CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ; null (or ``otherwise``) when nothing matches."""
    if not cases:
        return otherwise if otherwise is not None else F.lit(None)
    expr = F.when(cases[0][0], cases[0][1])
    for cond, value in cases[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(otherwise) if otherwise is not None else expr


def tender_type(name: Column, rules: list[TenderRule]) -> Column:
    """Type of the last matching rule; null when none matches or that rule has no type."""
    cases = [(name.rlike(anchored(r.pattern)), F.lit(r.type_id).cast("string")) for r in reversed(rules)]
    return _first_match(cases, None).cast("string")


def tender_interval(name: Column, rules: list[TenderRule]) -> Column:
    """Interval of the last matching rule that has one, which may be another rule."""
    cases = [
        (name.rlike(anchored(r.pattern)), F.lit(r.payment_interval).cast("int"))
        for r in reversed(rules)
        if r.payment_interval is not None
    ]
    return _first_match(cases, None).cast("int")


def classify_tenders(df: DataFrame, rules: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``type_id`` and ``payment_interval`` to every row from its tender name."""
    rs = tender_rules(rules)
    name = F.col(name_col)
    result = F.struct(tender_type(name, rs).alias("type_id"), tender_interval(name, rs).alias("payment_interval"))
    return materialized(df.drop("type_id", "payment_interval"), result)


def materialized(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of ``result`` as columns that later expressions read, not re-evaluate.

    Inlining one element through ``inline`` makes the rule chains a computed
    column: downstream expressions that mention the type several times (the
    due date, the business-day roll, the fee) then read it instead of
    repeating a chain of regular expressions inside a grouping key.
    """
    return df.select("*", F.inline(F.array(result)))


def classify_finishers(tenders: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct tender name with its payment type and payment term."""
    return classify_tenders(tenders.select("name").distinct(), rules).select("name", "type_id", "payment_interval")


def entry_matches(name: Column, value: Column, rule: EntryRule) -> Column:
    value_text = value.cast("string")
    return matches_at_start(name, rule.pattern) & value_text.rlike(anchored(rule.value_pattern))


def entry_type(name: Column, value: Column, rules: list[EntryRule]) -> Column:
    """Type of the highest-priority matching entry rule; null when none matches."""
    cases = [(entry_matches(name, value, r), F.lit(r.type_id).cast("string")) for r in rules]
    return _first_match(cases, None).cast("string")


def entry_fallback(name: Column, value: Column, rules: list[EntryRule]) -> Column:
    """True when the winning rule has no pattern (a catch-all), or when no rule matches."""
    cases = [(entry_matches(name, value, r), F.lit(not r.pattern)) for r in rules]
    return _first_match(cases, F.lit(True))


def classify_entries(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``type_id`` to every bank entry from its narrative and amount."""
    rs = entry_rules(rules)
    return materialized(entries.drop("type_id"), F.struct(entry_type(F.col("name"), F.col("value"), rs).alias("type_id")))


def rule_matches(tenders: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (tender, rule) pair where the rule's pattern matches the tender name.

    A join on a non-equality predicate: the small rule table is unrolled into
    an array of (rule, matched) structs per tender and exploded, so the fact
    table is scanned once and never shuffled.
    """
    rs = tender_rules(rules)
    if not rs:
        return tenders.select(
            F.col("id").alias("tender_id"), F.lit(None).cast("long").alias("rule_id"),
            F.lit(None).cast("string").alias("type_id"), F.lit(None).cast("int").alias("payment_interval"),
        ).limit(0)
    candidates = F.array(*[
        F.when(F.col("name").rlike(anchored(r.pattern)), F.struct(
            F.lit(r.id).cast("long").alias("rule_id"),
            F.lit(r.type_id).cast("string").alias("type_id"),
            F.lit(r.payment_interval).cast("int").alias("payment_interval"),
        ))
        for r in rs
    ])
    return (
        tenders.select(F.col("id").alias("tender_id"), F.explode(F.filter(candidates, lambda m: m.isNotNull())).alias("m"))
        .select("tender_id", "m.rule_id", "m.type_id", "m.payment_interval")
    )
