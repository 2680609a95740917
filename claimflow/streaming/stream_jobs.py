"""Structured Streaming jobs over folders of arriving claim files.

Every job reads a folder as a file stream (new files are picked up while it
runs), keeps its progress in a checkpoint folder, and writes with an
exactly-once sink, so a stop and restart neither loses nor repeats output:

* Append-only results use the file sink, whose commit log lists exactly the
  files of completed micro-batches; readers of the folder see only those.
* Results that change as rows arrive (counts per day) are
  written by ``foreachBatch`` as a complete snapshot per micro-batch into
  ``<target>/batch_id=<n>``. A replayed batch overwrites its own snapshot, and
  readers take the highest batch id (``read_snapshot``).
* The alias table is updated in place by ``foreachBatch``; merging a replayed
  batch again changes nothing.

De-duplication without a time bound keeps one state entry per distinct row,
and the stream-stream join keeps every listed line and fill. Stateful jobs
therefore use the RocksDB state store provider unless the session names one
(``spark.sql.streaming.stateStore.providerClass``): it keeps state on executor
disk instead of the JVM heap and checkpoints it incrementally. A restarted
query keeps the provider recorded in its checkpoint.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimflow.functions import clean_ndc, is_ndc11, parse_amount, parse_claim_date
from claimflow.operators.joins import broadcast_if_small
from claimflow.operators.reshape import unpivot_slots
from claimflow.plans.alias_table import update_alias_table
from claimflow.plans.cohort import LINE_COLUMNS, listed_spellings
from claimflow.plans.identity import contacts
from claimflow.session import remove_folder
from claimflow.sources import tables
from claimflow.sources.files import complete_folders

# Rows arriving more than this many days after their fill date count as late.
LATE_AFTER_DAYS = 30
# Buckets over which the cohort stream spreads each patient's fills; it keeps the patient's lines once for each.
PATIENT_BUCKETS = 4
# Snapshots kept for readers that are still using an earlier one.
KEPT_SNAPSHOTS = 3

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk, unless the session already names a provider."""
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``; ``max_files`` bounds the files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has drained its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _append_files(df: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", target), available_now)


class Snapshots:
    """Complete results in ``<target>/batch_id=<n>``; of those that this run wrote, only the newest few are kept."""

    def __init__(self, target: str):
        self.target, self.written = target, []

    def add(self, result: DataFrame, number: int) -> None:
        path = f"{self.target}/batch_id={number}"
        result.write.mode("overwrite").parquet(path)
        self.written.append(path)
        while len(self.written) > KEPT_SNAPSHOTS:
            remove_folder(result.sparkSession, self.written.pop(0))


def write_snapshots(df: DataFrame, target: str, checkpoint: str, available_now: bool,
                    mode: str = "complete") -> StreamingQuery:
    """Write each micro-batch's complete result as snapshot ``<target>/batch_id=<n>``."""

    snapshots = Snapshots(target)

    def save(batch: DataFrame, batch_id: int) -> None:
        snapshots.add(batch, batch_id)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(save)
    return _start(writer, available_now)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete snapshot written by ``write_snapshots``."""
    numbers = [int(name.split("=")[1]) for name in complete_folders(spark, target, "batch_id=")]
    if not numbers:
        raise FileNotFoundError(f"no snapshots in {target}")
    return spark.read.parquet(f"{target}/batch_id={max(numbers)}")


# ---------------------------------------------------------------------------
# The jobs
# ---------------------------------------------------------------------------


def stage_claims(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                 max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Land every arriving row once in a Parquet staging table, unchanged."""
    return _append_files(read_stream(spark, source, schema, max_files), target, checkpoint, available_now)


def clean_fills(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each distinct arriving fill once (judged before cleaning) with its drug code cleaned."""
    use_disk_state(spark)
    fills = read_stream(spark, source, schema, max_files).dropDuplicates()
    return _append_files(fills.withColumn("NDC", clean_ndc("NDC")), target, checkpoint, available_now)


def daily_fill_counts(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True,
                      late_after_days: int = LATE_AFTER_DAYS) -> StreamingQuery:
    """Distinct fills per fill date, split into on-time and late arrivals; snapshots updated per batch."""
    use_disk_state(spark)
    fills = read_stream(spark, source, schema, max_files).dropDuplicates()
    dated = fills.select(
        parse_claim_date("Fill_Date").alias("fill_date"),
        (F.datediff(F.to_date("Received_At"), parse_claim_date("Fill_Date")) > late_after_days).alias("_late"),
    ).where(F.col("fill_date").isNotNull())
    counts = dated.groupBy("fill_date").agg(
        F.count_if(~F.col("_late")).alias("on_time"), F.count_if(F.col("_late")).alias("late")
    )
    return write_snapshots(counts, target, checkpoint, available_now)


def quality_monitor(spark: SparkSession, medical_source: str, pharmacy_source: str, target: str,
                    checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Quality failures per table and arrival date over all arriving rows; snapshots updated per batch."""
    use_disk_state(spark)
    medical = read_stream(spark, medical_source, _schema(tables.MEDICAL_COLUMNS), max_files)
    pharmacy = read_stream(spark, pharmacy_source, _schema(tables.PHARMACY_COLUMNS), max_files)
    paid, billed = parse_amount("Amount_Paid"), parse_amount("Amount_Billed")
    med = medical.select(
        F.lit(tables.MEDICAL).alias("table_name"),
        F.to_date("Received_At").alias("received_date"),
        parse_claim_date("Service_Date").isNull().alias("_bad_date"),
        F.lit(None).cast("boolean").alias("_bad_ndc"),
        (paid.isNull() | billed.isNull() | (paid > billed)).alias("_bad_amount"),
    )
    rx = pharmacy.select(
        F.lit(tables.PHARMACY).alias("table_name"),
        F.to_date("Received_At").alias("received_date"),
        parse_claim_date("Fill_Date").isNull().alias("_bad_date"),
        (~is_ndc11(clean_ndc("NDC"))).alias("_bad_ndc"),
        F.lit(None).cast("boolean").alias("_bad_amount"),
    )
    counts = med.unionByName(rx).groupBy("table_name", "received_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_bad_date").alias("bad_dates"),
        F.count_if("_bad_ndc").alias("_n_bad_ndc"),
        F.count_if("_bad_amount").alias("_n_bad_amount"),
    ).select(
        "table_name", "received_date", "rows", "bad_dates",
        F.when(F.col("table_name") == tables.PHARMACY, F.col("_n_bad_ndc")).alias("bad_ndc"),
        F.when(F.col("table_name") == tables.MEDICAL, F.col("_n_bad_amount")).alias("bad_amounts"),
    )
    return write_snapshots(counts, target, checkpoint, available_now)


def cohort_updates(spark: SparkSession, medical_source: str, pharmacy_source: str, ndc_list: DataFrame,
                   diagnosis_list: DataFrame, target: str, checkpoint: str, max_files: int | None = None,
                   available_now: bool = True, patient_buckets: int = PATIENT_BUCKETS) -> StreamingQuery:
    """Keep the cohort pairs current as either claim table grows; code lists are static.

    Medical rows become condition lines and fills meet the cleaned drug list before anything is
    remembered, so state holds only listed lines and fills of patients with an ID. Repeats are dropped
    there (a late copy adds nothing), and a stream-stream join emits each new pair once. A patient's fills
    are dealt over ``patient_buckets`` by a hash, and the lines, of which there are fewer, stand in every
    bucket, so a very active patient is not joined by one task. The code lists are broadcast only after a
    bounded count proves them small.
    """
    use_disk_state(spark)
    medical = read_stream(spark, medical_source, _schema(tables.MEDICAL_COLUMNS), max_files)
    pharmacy = read_stream(spark, pharmacy_source, _schema(tables.PHARMACY_COLUMNS), max_files)
    codes = broadcast_if_small(diagnosis_list.select(F.col("diagnosis_code").alias("_code")).distinct())
    named = F.col("Patient_ID") != ""
    lines = unpivot_slots(
        medical.where(named), ["Patient_ID", "Service_Date", "Amount_Paid", "Amount_Billed"], tables.DIAGNOSIS_SLOTS,
        "Diagnosis_Code",
    ).select(
        "Patient_ID", "Diagnosis_Code", "Service_Date",
        F.col("Amount_Paid").alias("Med_Amount_Paid"), F.col("Amount_Billed").alias("Med_Amount_Billed"),
    )
    cond = lines.join(codes, F.col("Diagnosis_Code") == codes["_code"], "left_semi").dropDuplicates().withColumn(
        "_bucket", F.explode(F.sequence(F.lit(0), F.lit(patient_buckets - 1))))
    spellings = broadcast_if_small(listed_spellings(ndc_list))
    # Repeats are judged before cleaning, so the code as sent stays until they are gone.
    fills = pharmacy.where(named).join(spellings, clean_ndc("NDC") == spellings["_list_ndc"], "inner").dropDuplicates(
        tables.PHARMACY_COLUMNS).withColumn("_bucket", F.pmod(F.xxhash64(*tables.PHARMACY_COLUMNS), F.lit(patient_buckets)).cast("int")
    ).withColumn("NDC", F.col("_list_ndc")).drop("_list_ndc")
    pairs = cond.join(fills, ["Patient_ID", "_bucket"], "inner").select(
        *LINE_COLUMNS,
        *[c for c in tables.PHARMACY_COLUMNS if c != "Patient_ID"],
        F.explode(F.sequence(F.lit(1), F.col("_spellings"))).alias("_copy"),
    ).drop("_copy")
    return _append_files(pairs, target, checkpoint, available_now)


def _schema(columns: list[str]) -> StructType:
    fields = ", ".join(f"{c} {'timestamp_ntz' if c == 'Received_At' else 'string'}" for c in columns)
    return StructType.fromDDL(fields)


def alias_updates(spark: SparkSession, accounts_source: str, inquiries_source: str, accounts_schema: StructType,
                  inquiries_schema: StructType, target: str, checkpoint: str, max_files: int | None = None,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Keep the alias table at ``target`` current as account versions and inquiries arrive.

    Each micro-batch of either stream is merged into the table, which recomputes only the groups it touches; a newer
    account version can merge or split groups. A replayed micro-batch changes nothing. Read it with ``read_alias_table``.
    """
    one_at_a_time = threading.Lock()
    nobody = {"accounts": spark.createDataFrame([], accounts_schema), "inquiries": spark.createDataFrame([], inquiries_schema)}

    def merge(batch: DataFrame, kind: str) -> None:
        sources = nobody | {kind: batch}
        with one_at_a_time:  # both streams write the same table
            update_alias_table(spark, contacts(sources["accounts"], sources["inquiries"]), target)

    started = []
    for kind, source, schema in (("accounts", accounts_source, accounts_schema),
                                 ("inquiries", inquiries_source, inquiries_schema)):
        writer = (
            read_stream(spark, source, schema, max_files).writeStream
            .option("checkpointLocation", f"{checkpoint}/{kind}")
            .foreachBatch(lambda batch, _, kind=kind: merge(batch, kind))
        )
        query = _start(writer, available_now)
        if available_now:
            run_to_end(query)
        started.append(query)
    return started
