"""Declarative data-quality rules over raw extracts.

A rule names a column, a measure and a severity.  ``quality_report`` runs a
whole rule set as one aggregation over the table (plus one grouped pass per
key-uniqueness rule) and returns one row per rule:

    rule, column_name, severity, observed, passed

``observed`` is the number the rule measures; an ``error`` rule passes when
it is 0, an ``info`` rule always passes.  ``enforce`` then fails the job
once, naming every failed ``error`` rule, after the whole report exists.

Measures:

* ``unique``      -- non-NULL keys minus distinct keys.
* ``zero``        -- values equal to 0.
* ``range``       -- non-NULL values outside the inclusive range.
* ``null``        -- NULL values.
* ``populated``   -- non-NULL values.
* ``accepted``    -- non-NULL values outside the accepted list.
* ``values``      -- distinct values, NULL counting as one value.
* ``coordinates`` -- values NULL or outside the inclusive range.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
INFO = "info"


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    severity: str
    lo: float | None = None
    hi: float | None = None
    accepted: tuple = ()


def _c(name: str) -> Column:
    return F.col("`" + name + "`")


def measure(rule: Rule) -> Column:
    """The aggregate expression measuring a non-key rule."""
    c = _c(rule.column)
    if rule.rule == "null":
        return F.count_if(c.isNull())
    if rule.rule == "populated":
        return F.count(c)
    if rule.rule == "zero":
        return F.count_if(c == 0)
    if rule.rule == "range":
        return F.count_if(~c.between(rule.lo, rule.hi))
    if rule.rule == "accepted":
        return F.count_if(~c.isin(*rule.accepted))
    if rule.rule == "coordinates":
        return F.count_if(~F.coalesce(c.between(rule.lo, rule.hi), F.lit(False)))
    if rule.rule == "values":
        return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
    raise ValueError(f"unknown rule {rule.rule!r}")


def key_measures(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL, distinct and NULL key counts of ``df`` in one grouped pass.

    Columns: non_null_keys, distinct_keys, surplus, null_keys.  Counting per
    key combines on the map side, so a key repeated on many rows is shuffled
    once per task rather than once per row.
    """
    per_key = df.groupBy(_c(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    present = F.col("__k").isNotNull()
    out = per_key.agg(
        F.coalesce(F.sum(F.when(present, F.col("__n"))), F.lit(0)).alias("non_null_keys"),
        F.count_if(present).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~present, F.col("__n"))), F.lit(0)).alias("null_keys"),
    )
    return out.select(
        "non_null_keys",
        "distinct_keys",
        (F.col("non_null_keys") - F.col("distinct_keys")).alias("surplus"),
        "null_keys",
    )


def report_row(rule: Rule, observed: Column) -> Column:
    """One report row (rule, column_name, severity, observed) as a struct."""
    return F.struct(
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.severity).alias("severity"),
        observed.cast("long").alias("observed"),
    )


def quality_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, column_name, severity, observed, passed."""
    counting = [r for r in rules if r.rule != "unique"]
    parts = []
    if counting:
        measured = df.agg(*[measure(r).alias(f"m{i}") for i, r in enumerate(counting)])
        parts.append(
            measured.select(
                F.inline(F.array(*[report_row(r, F.col(f"m{i}")) for i, r in enumerate(counting)]))
            )
        )
    for r in rules:
        if r.rule == "unique":
            parts.append(key_measures(df, r.column).select(F.inline(F.array(report_row(r, F.col("surplus"))))))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn(
        "passed", (F.col("severity") == INFO) | (F.col("observed") == 0)
    )


class QualityGateError(RuntimeError):
    """Raised once when error rules fail; names every failed rule."""

    def __init__(self, failures: list[str], where: str | None = None):
        self.failures = failures
        text = "failed error rules: " + "; ".join(failures)
        if where:
            text += f" (report written to {where})"
        super().__init__(text)


def failed_error_rules(report: DataFrame) -> list[str]:
    """Descriptions of the failed error rules of a report (a handful of rows)."""
    keys = [c for c in ("file", "rule", "column_name") if c in report.columns]
    failed = (
        report.where((F.col("severity") == ERROR) & ~F.col("passed"))
        .select(*keys, "observed")
        .orderBy(*keys)
        .collect()
    )
    return [
        " ".join(str(r[k]) for k in keys) + f" (observed {r['observed']})" for r in failed
    ]


def enforce(report: DataFrame, where: str | None = None) -> None:
    """Fail once, naming every failed error rule of ``report``."""
    failures = failed_error_rules(report)
    if failures:
        raise QualityGateError(failures, where)


# Rules of the incident checker, on raw column names: key, ages, required
# fields, the part 1/2 class, optional fields and secondary crime codes.
CRIME_RULES: list[Rule] = [
    Rule("unique", "dr_no", ERROR),
    Rule("zero", "vict_age", INFO),
    Rule("range", "vict_age", INFO, 0, 120),
    Rule("null", "date_rptd", ERROR),
    Rule("null", "date_occ", ERROR),
    Rule("null", "time_occ", ERROR),
    Rule("null", "area_name", ERROR),
    Rule("accepted", "part_1_2", ERROR, accepted=(1, 2)),
    Rule("null", "crm_cd", ERROR),
    Rule("null", "crm_cd_desc", ERROR),
    Rule("values", "vict_sex", INFO),
    Rule("null", "vict_descent", INFO),
    Rule("null", "premis_desc", INFO),
    Rule("populated", "weapon_used_cd", INFO),
    Rule("null", "status", INFO),
    Rule("range", "crm_cd_1", INFO, 100, 9999),
    Rule("range", "crm_cd_2", INFO, 100, 9999),
    Rule("range", "crm_cd_3", INFO, 100, 9999),
    Rule("range", "crm_cd_4", INFO, 100, 9999),
    Rule("null", "location", INFO),
    Rule("null", "lat", INFO),
    Rule("null", "lon", INFO),
]

# Rules of the arrest checker, on raw column names.  Coordinates are checked
# against the city's bounding box: latitude 30 to 40, longitude -120 to -110.
ARREST_RULES: list[Rule] = [
    Rule("unique", "report_id", ERROR),
    Rule("null", "arrest_date", ERROR),
    Rule("null", "arrest_time", INFO),
    Rule("null", "area_id", INFO),
    Rule("null", "area_name", ERROR),
    Rule("zero", "age", INFO),
    Rule("range", "age", INFO, 0, 120),
    Rule("values", "sex_code", INFO),
    Rule("null", "descent_code", ERROR),
    Rule("values", "arrest_type_code", INFO),
    Rule("null", "charge", INFO),
    Rule("null", "disposition_description", INFO),
    Rule("null", "address", INFO),
    Rule("coordinates", "lat", INFO, 30, 40),
    Rule("coordinates", "lon", INFO, -120, -110),
    Rule("null", "location", INFO),
]


def measured_rows(df: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    """Evaluate several rows of aggregates in one pass over ``df``.

    Each entry of ``rows`` maps output column names to expressions (literals
    or aggregates).  The table is aggregated once and the single result row
    is unpivoted into one output row per entry.
    """
    aggregates = []
    structs = []
    for i, row in enumerate(rows):
        fields = []
        for name, expr in row.items():
            alias = f"__m{i}_{name}"
            aggregates.append(expr.alias(alias))
            fields.append(F.col(alias).alias(name))
        structs.append(F.struct(*fields))
    return df.agg(*aggregates).select(F.inline(F.array(*structs)))
