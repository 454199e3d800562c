"""Small summaries of the extracts that are stored and later merged or compared without the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from blotter.functions.datetime import date_from_text
from blotter.operators import cleaning
from blotter.operators.cleaning import quoted
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import DOWNLOAD_SUFFIX, Extracts
from blotter.sources.sinks import output_root, replace_table

# Sketches of 2^14 hashes: exact below that number of reports, and within 2.5% beyond it.
SKETCH_BITS = 14

# Values held by this share of a file's rows are frequent.
FREQUENT = 0.01
# Estimated counts are off by at most 3.5 / TRACKED of the rows.
TRACKED = 8192
# The cut lies below FREQUENT, so that no estimate hides a frequent value.
CUT = 0.0095

# A column's distribution is stored as this many steps of equal share.
STEPS = 500
# Distances and filled shares beyond these are drift; the first grows for small files.
DRIFT, SMALL_FILES, FILLED_DRIFT = 0.05, 1.63, 0.05


def monthly_summaries(crimes: DataFrame) -> DataFrame:
    """One mergeable sketch of the report numbers for each area and month of ``crimes``."""
    month = F.trunc(date_from_text("date_occ"), "month")
    known = crimes.where("date_occ is not null and area_name is not null")
    sketch = F.theta_sketch_agg("dr_no", SKETCH_BITS)
    return known.groupBy(F.col("area_name").alias("area"), month.alias("month")).agg(sketch.alias("reports"))


def counts_to_date(summaries: DataFrame) -> DataFrame:
    """Distinct reports per area and month: in the month, the year so far and the last twelve months.

    Every area has every month from the first to the last of all.  Only the summaries are read.
    """
    limits = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
    grid = summaries.select("area").distinct().join(F.broadcast(limits)).select("area", months.alias("month"))
    # A month's summary counts in up to twelve periods of each kind.
    ahead = summaries.select("area", "reports", F.col("month").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(11))).alias("later"))
    ahead = ahead.withColumn("month", F.add_months("of", F.col("later")))
    same_year = F.year("month") == F.year("of")
    merged = lambda kept: F.theta_sketch_estimate(F.theta_union_agg(F.when(kept, F.col("reports")), SKETCH_BITS))
    counts = ahead.groupBy("area", "month").agg(
        merged(F.col("later") == 0).alias("in_month"), merged(same_year).alias("year_to_date"), merged(F.lit(True)).alias("last_12_months")
    )
    names = ("in_month", "year_to_date", "last_12_months")
    return grid.join(counts, ["area", "month"], "left").select("area", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])


def report_counts_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crime reports per area for the month, the year to date and the last twelve months.

    The monthly summaries are published as ``report_summaries``; the counts are merged from them.
    """
    crimes = cleaning.valid_crimes(Extracts(spark, folder).crimes())
    return counts_to_date(replace_table(spark, monthly_summaries(crimes), output_root(spark), "report_summaries"))


def dominant_values(table: DataFrame) -> DataFrame:
    """The values that at least one row in a hundred has, per text column, with their estimated rows.

    One pass with a small table of counters for each column, whatever the number of values.
    """
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    most = F.lit(int(1 / CUT) + 2)
    tops = [F.call_function("approx_top_k", quoted(c), most, F.lit(TRACKED)).alias(f"top_{i}") for i, c in enumerate(texts)]
    found = table.agg(F.count(F.lit(1)).alias("all"), *tops)
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"top_{i}").alias("top")) for i, c in enumerate(texts)])
    values = found.select("all", F.inline(columns)).select("all", "column_name", F.inline("top"))
    return values.where(F.col("item").isNotNull() & (F.col("count") >= F.col("all") * CUT)).select(
        "column_name", F.col("item").alias("value"), F.col("count").alias("rows")
    )


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """The values that dominate each text column of the extracts, to spot placeholders and defaults."""
    ex = Extracts(spark, folder)
    files = [*CRIME_FILES, *ARREST_FILES]
    return reduce(DataFrame.unionByName, [dominant_values(ex.read(name)).select(F.lit(name).alias("file"), "*") for name in files])


def distributions(table: DataFrame) -> DataFrame:
    """One row per number column: all ``rows``, the ``filled`` ones and quantiles in equal ``steps``."""
    shares = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    numbers = [f.name for f in table.schema.fields if isinstance(f.dataType, NumericType)]
    measures = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(quoted(c)).alias("filled"),
            F.percentile_approx(quoted(c).cast("double"), shares, 20 * STEPS).alias("steps"),
        )
        for c in numbers
    ]
    return table.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def _distance(before: Column, after: Column) -> Column:
    """The largest difference between two distributions, each given by its steps."""
    share = lambda steps, v: F.size(F.filter(steps, lambda q: q <= v)) / (STEPS + 1)
    below = lambda steps, v: F.size(F.filter(steps, lambda q: q < v)) / (STEPS + 1)
    points = F.array_distinct(F.concat(before, after))
    apart = F.transform(points, lambda v: F.greatest(
        F.abs(share(before, v) - share(after, v)), F.abs(below(before, v) - below(after, v))
    ))
    return F.array_max(apart)


def compare_distributions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which number columns are distributed differently in two summaries made by ``distributions``."""
    b, a = before.alias("b"), after.alias("a")
    part = lambda side: F.coalesce(F.col(f"{side}.filled") / F.nullif(F.col(f"{side}.rows"), F.lit(0)), F.lit(0.0))
    both = b.join(a, F.col("b.column_name") == F.col("a.column_name")).select(
        "b.column_name", part("b").alias("filled_before"), part("a").alias("filled_after"),
        F.when((F.col("b.filled") > 0) & (F.col("a.filled") > 0), _distance(F.col("b.steps"), F.col("a.steps"))).alias("distance"),
        F.sqrt(1 / F.nullif(F.col("b.filled"), F.lit(0)) + 1 / F.nullif(F.col("a.filled"), F.lit(0))).alias("chance"),
    )
    far = F.coalesce(F.col("distance") > DRIFT + SMALL_FILES * F.col("chance"), F.lit(False))
    emptier = F.abs(F.col("filled_before") - F.col("filled_after")) > FILLED_DRIFT
    return both.withColumn("drifted", far | emptier).drop("chance")


def extract_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Number columns whose values are distributed differently in a file's next issue.

    The summaries of both issues are published as ``distributions``, so the next
    download can be compared without reading the last one again.
    """
    stored = []
    for name in (*CRIME_FILES, *ARREST_FILES):
        for suffix in ("", DOWNLOAD_SUFFIX):
            table = Extracts(spark, folder, suffix).read(name)
            stored.append(distributions(table).select(F.lit(name).alias("file"), F.lit(suffix).alias("issue"), "*"))
    summaries = replace_table(spark, reduce(DataFrame.unionByName, stored), output_root(spark), "distributions")
    parts = []
    for name in (*CRIME_FILES, *ARREST_FILES):
        of = lambda issue: summaries.where((F.col("file") == name) & (F.col("issue") == issue))
        parts.append(compare_distributions(of(""), of(DOWNLOAD_SUFFIX)).select(F.lit(name).alias("file"), "*"))
    return reduce(DataFrame.unionByName, parts)


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("report_counts_to_date", "frequent_values", "extract_drift")
