"""Declarative data-quality checks.

A check selects violations; it passes when there are none. All checks of a
model are evaluated together in one pass over it. The gate reports every check before it fails,
and never drops rows from the models it checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


UNIQUENESS = ("unique", "unique_combination")


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique, unique_combination,
    accepted_range, non_negative or expression."""

    model: str
    kind: str
    columns: tuple[str, ...]
    predicate: Column | None = None
    label: str | None = None

    @property
    def columns_text(self) -> str:
        return self.label or ",".join(self.columns)


def not_null(model: str, col: str) -> Check:
    return Check(model, "not_null", (col,))


def unique(model: str, col: str) -> Check:
    return Check(model, "unique", (col,))


def unique_combination(model: str, *cols: str) -> Check:
    return Check(model, "unique_combination", tuple(cols))


def accepted_range_above(model: str, col: str, low: float) -> Check:
    """Values must be strictly above ``low``; NULL passes."""
    return Check(model, "accepted_range", (col,), F.col(col) > F.lit(low))


def non_negative(model: str, col: str) -> Check:
    """Values must not be below zero; zero and NULL pass."""
    return Check(model, "non_negative", (col,), F.col(col) >= F.lit(0))


def expression(model: str, label: str, predicate: Column) -> Check:
    """``predicate`` must hold; a NULL result passes."""
    return Check(model, "expression", (), predicate, label)


def _violation(c: Check) -> Column:
    if c.kind == "not_null":
        return F.col(c.columns[0]).isNull()
    # NULL passes: only a predicate that is definitely false is a violation.
    return F.coalesce(~c.predicate, F.lit(False))


def _row(c: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(c.model).alias("model"),
        F.lit(c.kind).alias("check"),
        F.lit(c.columns_text).alias("columns"),
        failures.cast("long").alias("failures"),
    )


def evaluate(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: model, check, columns, failures, passed.

    Each model is scanned once: a row becomes one item for each uniqueness check, with the
    check's number and the row's key, and one for each row-level check that it violates.
    """
    parts: list[DataFrame] = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        if not mine:
            continue
        items = []
        for i, c in enumerate(mine):
            number = F.lit(i).alias("number")
            if c.kind in UNIQUENESS:
                item = F.struct(number, F.to_json(F.struct(*c.columns)).alias("key"))
                items.append(F.when(F.col(c.columns[0]).isNotNull(), item) if c.kind == "unique" else item)
            else:
                items.append(F.when(_violation(c), F.struct(number, F.lit(None).cast("string").alias("key"))))
        groups = df.select(F.explode(F.array_compact(F.array(*items))).alias("item")).groupBy("item.number", "item.key").count()
        failures = [
            F.count_if((F.col("number") == i) & (F.col("count") > 1))
            if c.kind in UNIQUENESS
            else F.coalesce(F.sum(F.when(F.col("number") == i, F.col("count"))), F.lit(0))
            for i, c in enumerate(mine)
        ]
        found = groups.agg(*[n.alias(f"_c{i}") for i, n in enumerate(failures)])
        rows = F.array(*[_row(c, F.col(f"_c{i}")) for i, c in enumerate(mine)])
        parts.append(found.select(F.explode(rows).alias("r")).select("r.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


class QualityGateError(RuntimeError):
    """At least one declared check found violations."""


def enforce(report: DataFrame) -> DataFrame:
    """Fail after reporting every check, when any check has failures.

    The report holds one row per declared check, so collecting it is cheap.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        lines = ", ".join(f"{r['model']}.{r['check']}({r['columns']})={r['failures']}" for r in failed)
        raise QualityGateError(f"{len(failed)} of {len(rows)} checks failed: {lines}")
    return report
