"""Data-quality checks that return one report shape: check, checked, failed, passed.

Checks over one table are fused into a single aggregate (one scan, partial
aggregation on every partition), then turned into report rows. Only the report,
a handful of rows, is ever brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from claimflow.functions import blank_to_null, is_ndc11, parse_amount, parse_claim_date

REPORT_SCHEMA = StructType(
    [
        StructField("check", StringType()),
        StructField("checked", LongType()),
        StructField("failed", LongType()),
        StructField("passed", BooleanType()),
    ]
)


def fused_checks(df: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """Count rows and, per named check, the rows where its failure condition holds; one pass.

    ``failures`` maps a check name to a boolean column that is true for a
    failing row (NULL counts as not failing, so conditions should be NULL-safe).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_f{i}") for i, cond in enumerate(failures.values())]
    totals = df.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("check"), F.col("_rows").alias("checked"), F.col(f"_f{i}").alias("failed"))
        for i, name in enumerate(failures)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*").withColumn(
        "passed", F.col("failed") == 0
    )


def report(spark: SparkSession, rows: Sequence[tuple[str, int, int]]) -> DataFrame:
    """A report DataFrame from (check, checked, failed) tuples computed earlier."""
    return spark.createDataFrame([(c, int(n), int(f), int(f) == 0) for c, n, f in rows], REPORT_SCHEMA)


def required_fields_failure(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | blank_to_null(c).isNull()
    return cond


def date_failure(col: str) -> Column:
    return parse_claim_date(col).isNull()


def ndc_digits_failure(col: str) -> Column:
    return ~is_ndc11(col)


def billed_vs_paid_failure(billed: str, paid: str) -> Column:
    b, p = parse_amount(billed), parse_amount(paid)
    return b.isNull() | p.isNull() | (p > b)


def check_dates(df: DataFrame, col: str, name: str) -> DataFrame:
    """'valid_date:<name>': rows whose date is NULL or does not parse fail."""
    return fused_checks(df, {f"valid_date:{name}": date_failure(col)})


def check_ndc_digits(df: DataFrame, col: str = "NDC") -> DataFrame:
    """'ndc_11_digits': rows whose code is NULL or not exactly 11 ASCII digits fail."""
    return fused_checks(df, {"ndc_11_digits": ndc_digits_failure(col)})


def check_billed_vs_paid(df: DataFrame, billed: str = "Amount_Billed", paid: str = "Amount_Paid") -> DataFrame:
    """'billed_ge_paid': rows with an unparseable amount or paid above billed (as numbers) fail."""
    return fused_checks(df, {"billed_ge_paid": billed_vs_paid_failure(billed, paid)})


def ndc_format_audit(df: DataFrame, col: str = "NDC") -> DataFrame:
    """One row: checked, wrong_length (NULL or not 11 characters), with_dash, passed."""
    c = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(c.isNull() | (F.length(c) != 11)).alias("wrong_length"),
        F.count_if(F.coalesce(c.contains("-"), F.lit(False))).alias("with_dash"),
    ).withColumn("passed", (F.col("wrong_length") == 0) & (F.col("with_dash") == 0))


def ndc_format_offenders(df: DataFrame, col: str = "NDC") -> DataFrame:
    """The rows that fail the format audit, for inspection."""
    c = F.col(col)
    return df.where(c.isNull() | (F.length(c) != 11) | F.coalesce(c.contains("-"), F.lit(False)))


def check_row_counts(sources: dict[str, DataFrame], staged: DataFrame, source_col: str = "source") -> DataFrame:
    """'row_count:<table>': source rows against staged rows tagged with that source; failed = |difference|."""
    sides = [df.select(F.lit(name).alias("_t"), F.lit(1).alias("_src")) for name, df in sources.items()]
    sides.append(staged.where(F.col(source_col).isin(list(sources))).select(F.col(source_col).alias("_t"),
                                                                            F.lit(0).alias("_src")))
    tagged = sides[0]
    for side in sides[1:]:
        tagged = tagged.unionByName(side)
    counts = tagged.groupBy("_t").agg(
        F.count_if(F.col("_src") == 1).alias("_n_src"), F.count_if(F.col("_src") == 0).alias("_n_dst")
    )
    # Starting from the list of sources gives an empty table its row too.
    named = staged.sparkSession.createDataFrame([(name,) for name in sources], "_name string")
    n_src, n_dst = (F.coalesce(c, F.lit(0)) for c in ("_n_src", "_n_dst"))
    return named.join(counts, F.col("_name") == F.col("_t"), "left").select(
        F.concat(F.lit("row_count:"), F.col("_name")).alias("check"),
        n_src.alias("checked"),
        F.abs(n_src - n_dst).alias("failed"),
    ).withColumn("passed", F.col("failed") == 0)


def check_delta_loaded(delta: DataFrame, target: DataFrame, cols: Sequence[str]) -> DataFrame:
    """'delta_loaded': distinct delta records without an equal target row (NULLs equal) fail."""
    records = delta.select(*cols).distinct()
    found = target.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct().withColumn("_hit", F.lit(True))
    cond = [records[c].eqNullSafe(found[f"_r_{c}"]) for c in cols]
    return (
        records.join(found, cond, "left")
        .agg(F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_hit").isNull()).alias("failed"))
        .select(F.lit("delta_loaded").alias("check"), "checked", "failed")
        .withColumn("passed", F.col("failed") == 0)
    )
