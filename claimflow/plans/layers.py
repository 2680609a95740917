"""The layered claims flow from end to end, each layer opening only when the checks before it pass.

Each claims table runs by itself through four layers:

- ``staged``: the rows as delivered, tagged with source and run. Checked against the source's row count.
- ``cleaned``: one standardised row per valid claim; rejected rows go to the quarantine with their reason. Checked for
  amounts paid above the amounts billed, or for drug codes that are not 11 digits.
- ``mart``: the cleaned rows as analysts read them. Checked for cleaned rows that are missing.
- ``warehouse``: the rows added to the fact of the star schema. Checked for mart rows without their fact rows.

A layer is written where readers don't see it, checked there, and made current only if nothing
failed. So a failed layer leaves all published tables as they were, and the rows that were checked are
the rows that are published. (Dimensions may gain values that no fact row uses yet.) Later layers of that table don't run; the other table goes on. A rerun on
the same input replaces layers by equal ones and adds nothing to the fact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import is_ndc11
from claimflow.plans import curate, quality, warehouse
from claimflow.plans.sql_text import is_ndc11_sql
from claimflow.session import materialize, work_dir
from claimflow.sources import tables
from claimflow.sources.files import path_exists, prepare_version, read_published, release_version

LAYERS = ["staged", "cleaned", "mart", "warehouse"]
REPORT_SCHEMA = "table_name string, layer string, row_count bigint, failed bigint, status string"


@dataclass(frozen=True)
class ClaimsFlow:
    """What differs between the flows of two claims tables."""

    checked: Callable[[DataFrame], DataFrame]
    columns: list[str]
    fault: Callable[[], Column]
    star: warehouse.StarSchema
    facts: Callable[[DataFrame], DataFrame]


FLOWS = {
    tables.MEDICAL: ClaimsFlow(
        curate.reject_invalid_medical, curate.MEDICAL_STD_COLUMNS, lambda: F.col("Amount_Paid") > F.col("Amount_Billed"),
        warehouse.MEDICAL_STAR, warehouse.diagnosis_lines),
    tables.PHARMACY: ClaimsFlow(
        curate.reject_invalid_pharmacy, curate.PHARMACY_STD_COLUMNS, lambda: ~is_ndc11("NDC"), warehouse.PHARMACY_STAR, lambda fills: fills),
}


def missing_rows(wanted: DataFrame, present: DataFrame, columns: list[str]) -> int:
    """Rows of ``wanted`` without a row of ``present`` equal in ``columns`` (NULLs equal)."""
    there = present.select(*(F.col(c).alias(f"_{c}") for c in columns))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return wanted.join(there, same, "left_anti").count()


class LayeredRun:
    """One run of one claims table. Each layer's method returns its rows, its failures and what makes it current."""

    def __init__(self, spark: SparkSession, table: str, raw: DataFrame, path: str, run_id: str) -> None:
        self.spark, self.table, self.raw, self.path, self.run_id = spark, table, raw, f"{path}/{table}", run_id
        self.flow = FLOWS[table]

    def staged(self) -> tuple[int, int, Callable[[], None]]:
        folder, rows = self._prepare("staged", quality.stage_raw({self.table: self.raw}, self.run_id))
        count = rows.count()
        return count, abs(self.raw.count() - count), lambda: release_version(self.spark, folder)

    def cleaned(self) -> tuple[int, int, Callable[[], None]]:
        staged = read_published(self.spark, f"{self.path}/staged").select(*self.raw.columns)
        checked = materialize(self.flow.checked(staged), "checked-claims")
        rejected = checked.where(~F.col("valid")).withColumn("run_id", F.lit(self.run_id))
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{self.path}/quarantine")
        folder, rows = self._prepare("cleaned", curate.one_row_per_claim(checked.where("valid"), self.flow.columns))
        totals = rows.agg(F.count(F.lit(1)), F.count_if(F.coalesce(self.flow.fault(), F.lit(False)))).first()
        return totals[0], totals[1], lambda: release_version(self.spark, folder)

    def mart(self) -> tuple[int, int, Callable[[], None]]:
        cleaned = read_published(self.spark, f"{self.path}/cleaned")
        folder, rows = self._prepare("mart", cleaned)
        return rows.count(), missing_rows(cleaned, rows, cleaned.columns), lambda: release_version(self.spark, folder)

    def warehouse(self) -> tuple[int, int, Callable[[], None]]:
        path, star = f"{self.path}/warehouse", self.flow.star
        records = self.flow.facts(read_published(self.spark, f"{self.path}/mart"))
        added = materialize(warehouse.new_fact_rows(self.spark, records, star, path), "new-facts")
        fact = added.select(*star.fact_columns)
        if path_exists(self.spark, f"{path}/fact"):
            fact = fact.unionByName(self.spark.read.parquet(f"{path}/fact").select(*star.fact_columns)).distinct()

        def append() -> None:
            if not added.isEmpty():
                warehouse.append_fact_rows(added, path)

        return fact.count(), missing_rows(records, fact, star.fact_columns), append

    def _prepare(self, layer: str, rows: DataFrame) -> tuple[str, DataFrame]:
        folder = prepare_version(rows, f"{self.path}/{layer}")
        return folder, self.spark.read.schema(rows.schema).parquet(folder)

    def report(self) -> list[tuple[str, str, int | None, int | None, str]]:
        """Run the layers in order until one fails; one row for each."""
        rows: list[tuple[str, str, int | None, int | None, str]] = []
        for layer in LAYERS:
            if rows and rows[-1][-1] != "passed":
                rows.append((self.table, layer, None, None, "not_run"))
                continue
            count, failed, make_current = getattr(self, layer)()
            if not count:
                failed = max(failed, 1)  # an empty layer is never right
            if not failed:
                make_current()
            rows.append((self.table, layer, count, failed, "failed" if failed else "passed"))
        return rows


def layered_claims_run(spark: SparkSession, sources: dict[str, DataFrame], path: str, run_id: str) -> DataFrame:
    """Run the flow over the claims tables in ``sources``, publish below ``path`` and record the report with the run's id."""
    rows = [row for table, raw in sources.items() for row in LayeredRun(spark, table, raw, path, run_id).report()]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    quality.append_metrics(report, f"{path}/report", run_id)
    return report


def run_layered_claims(spark: SparkSession, root: str) -> DataFrame:
    sources = {tables.MEDICAL: tables.medical(spark, root), tables.PHARMACY: tables.pharmacy(spark, root)}
    return layered_claims_run(spark, sources, work_dir(spark, "layered-claims"), quality.DEFAULT_RUN_ID)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------


def _flow_sql(table: str, cleaned: str, fault: str, fact: str) -> str:
    return f"""SELECT '{table}' AS table_name, layer,
  CASE WHEN ran THEN CAST(n AS BIGINT) END AS row_count, CASE WHEN ran THEN CAST(bad AS BIGINT) END AS failed,
  CASE WHEN NOT ran THEN 'not_run' WHEN bad = 0 THEN 'passed' ELSE 'failed' END AS status
FROM (SELECT layer, n, bad, coalesce(max(bad) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS ran FROM (
  SELECT step, layer, n, greatest(bad, CAST(n = 0 AS INTEGER)) AS bad FROM (
    SELECT 1 AS step, 'staged' AS layer, count(*) AS n, 0 AS bad FROM {table}
    UNION ALL SELECT 2, 'cleaned', count(*), count(*) FILTER (WHERE {fault}) FROM ({cleaned})
    UNION ALL SELECT 3, 'mart', count(*), 0 FROM ({cleaned})
    UNION ALL SELECT 4, 'warehouse', count(*), 0 FROM ({fact}))))"""


LAYERED_CLAIMS_SQL = "\nUNION ALL\n".join([
    _flow_sql(tables.MEDICAL, curate.CURATE_MEDICAL_SQL, "Amount_Paid > Amount_Billed", warehouse.MEDICAL_FACT_SQL),
    _flow_sql(tables.PHARMACY, curate.CURATE_PHARMACY_SQL, f"NOT {is_ndc11_sql('NDC')}", warehouse.PHARMACY_FACT_SQL)])
