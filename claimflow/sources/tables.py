"""Loading the claim tables from a folder of Parquet tables.

A tables folder holds one Parquet table per name, ``<root>/<name>.parquet``:
``medical_claims``, ``pharmacy_claims``, ``ndc_codes``, ``diagnosis_codes``,
``member_accounts`` and ``chat_inquiries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEDICAL = "medical_claims"
PHARMACY = "pharmacy_claims"
NDC_LIST = "ndc_codes"
DIAGNOSIS_LIST = "diagnosis_codes"
ACCOUNTS = "member_accounts"
INQUIRIES = "chat_inquiries"

MEDICAL_COLUMNS = [
    "Patient_ID",
    "Diagnosis_Code_1",
    "Diagnosis_Code_2",
    "Diagnosis_Code_3",
    "Diagnosis_Code_4",
    "Service_Date",
    "Amount_Paid",
    "Amount_Billed",
    "Received_At",
]
PHARMACY_COLUMNS = [
    "Patient_ID",
    "NDC",
    "Fill_Date",
    "Quantity",
    "Days_Supply",
    "Drug_Name",
    "Pharmacy_ID",
    "Amount_Paid",
    "Received_At",
]
DIAGNOSIS_SLOTS = ["Diagnosis_Code_1", "Diagnosis_Code_2", "Diagnosis_Code_3", "Diagnosis_Code_4"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(root, name))


def medical(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, MEDICAL)


def pharmacy(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, PHARMACY)


def ndc_list(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, NDC_LIST)


def diagnosis_list(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, DIAGNOSIS_LIST)


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, ACCOUNTS)


def inquiries(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, INQUIRIES)
