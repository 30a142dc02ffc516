"""Field-level views of the payables feed: decoders, overlays, padding, sources.

These read fields by their layout names, so a changed layout moves them.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions import decode
from feedspark.layout import Layout
from feedspark.plans.payables import feed_records, job_params, payables_layout, scan_payables
from feedspark.session import read_table
from feedspark.sources.gzip import content_slices, gz_feed_slices
from feedspark.sources.records import full_slices, scan_records


def decode_fields(
    records: DataFrame,
    layout: Layout,
    fields: Mapping[str, str],
    *,
    keep: Sequence[str] = ("file_uri", "record_index"),
    encoding: str = "ebcdic",
) -> DataFrame:
    """Decode chosen layout items of every full-length slice.

    ``fields`` maps output names to layout item names (hyphens or
    underscores). Slices of another length give no row.
    """
    staged = full_slices(records, layout.record_length)
    src = decode.FieldSource("`record_bytes`", encoding)
    exprs = []
    for out, item_name in fields.items():
        item = layout.find(item_name.replace("-", "_"))
        exprs.append(
            f"{decode.field_sql(src, item.offset, item.length, item.picture)} AS {decode.quote_name(out)}"
        )
    return staged.selectExpr(*[decode.quote_name(k) for k in keep], *exprs)


def _decode_query(spark: SparkSession, root: str, fields: Mapping[str, str]) -> DataFrame:
    params = job_params(spark, root)
    return decode_fields(
        feed_records(spark, root),
        payables_layout(spark, root),
        fields,
        encoding=params.get("encoding", "ebcdic"),
    )


def decode_text(spark: SparkSession, root: str) -> DataFrame:
    """EBCDIC text fields of every full slice as trimmed strings."""
    return _decode_query(spark, root, {
        "operator_id": "AP-OPERATOR-ID",
        "osi_transaction_id": "AP-OSI-TRAN-ID",
        "currency_code": "AP-CURRENCY-CODE",
        "bank_reference": "AP-BANK-REFERENCE",
    })


def decode_zoned(spark: SparkSession, root: str) -> DataFrame:
    """Zoned-decimal fields of every full slice; NULL when malformed."""
    return _decode_query(spark, root, {
        "vendor_id": "AP-VENDOR-ID",
        "store_id": "AP-STORE-ID",
        "invoice": "AP-INVOICE-NO",
        "invoice_suffix": "AP-INVOICE-SUFFIX",
        "invoice_sequence": "AP-INV-SEQ",
    })


def decode_packed(spark: SparkSession, root: str) -> DataFrame:
    """Packed-decimal integer fields of every full slice; NULL when malformed."""
    return _decode_query(spark, root, {
        "control_number": "AP-CONTROL-NO",
        "batch_number": "AP-BATCH-NO",
        "po_number": "AP-PO-NO",
        "invoice_date": "AP-INV-DATE",
        "control_group_number": "AP-CTRL-GROUP-NO",
        "source_timestamp": "AP-SOURCE-TIME-STAMP",
    })


def decode_implied_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Packed amounts with an implied decimal point, as exact decimals."""
    return _decode_query(spark, root, {
        "discount_percent": "AP-DISC-PCT",
        "discount_amount": "AP-DISC-AMT",
        "invoice_cost": "AP-INV-COST",
        "retail_amount": "AP-RETAIL-AMT",
        "allowance_amount": "AP-ALLOW-AMT",
    })


def scan_redefines(spark: SparkSession, root: str) -> DataFrame:
    """Every overlaid view of the same bytes, decoded independently on every record."""
    return _decode_query(spark, root, {
        "vendor_id": "AP-VENDOR-ID",
        "vendor_number": "AP-VENDOR-NUMBER",
        "vendor_department": "AP-VENDOR-DEPARTMENT",
        "vendor_number_x": "AP-VENDOR-NUMBER-X",
        "vendor_department_x": "AP-VENDOR-DEPARTMENT-X",
        "orig_control_number": "AP-ORIG-CONTROL-NO",
        "invoice_id": "AP-INVOICE-ID",
        "original_factura_number": "AP-ORIG-FACTURA-NO",
        "bank_reference": "AP-BANK-REFERENCE",
        "control_group_number": "AP-CTRL-GROUP-NO",
        "receiver_number": "AP-RCVR-NO",
        "argument_invoice_date": "AP-ARG-INV-DATE",
        "tax_code": "AP-TAX-CODE",
        "account_error_flag": "AP-ACCT-ERROR-FLAG",
    })


def scan_fillers(spark: SparkSession, root: str) -> DataFrame:
    """Unnamed groups and FILLER-prefixed names as the scan exposes them."""
    return scan_payables(spark, root).select(
        "file_uri",
        "record_index",
        "FILLER_1",
        "FILLER_C_SAP_DOCNBR",
        F.col("FILLER_A_NEW_FIELDS.FILLER_A_BLANKS").alias("FILLER_A_BLANKS"),
    )


def scan_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Records scanned per source file URI (carried unencoded through the scan)."""
    return (
        scan_payables(spark, root, keep=())
        .groupBy("input_file_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def scan_records_query(spark: SparkSession, root: str) -> DataFrame:
    """The full scan of the payables feed: every layout column plus input_file_name."""
    return scan_payables(spark, root, keep=("record_index",), engine="vectorized")


def scan_bin_gz(spark: SparkSession, root: str) -> DataFrame:
    """Records of ``.gz``-named feeds, gunzipped when the content is gzip."""
    layout = payables_layout(spark, root)
    params = job_params(spark, root)
    slices = gz_feed_slices(feed_records(spark, root), layout.record_length)
    scanned = scan_records(
        slices, layout, encoding=params.get("encoding", "ebcdic"), keep=("record_index",)
    )
    return scanned.select(
        "input_file_name",
        "record_index",
        F.col("AP_VENDOR_ID").alias("vendor_id"),
        F.col("AP_INVOICE_NO").alias("invoice"),
        F.col("AP_INV_COST").alias("invoice_cost"),
    )


def scan_root_policy(spark: SparkSession, root: str) -> DataFrame:
    """The scan with all columns below one struct, named after the layout's root group."""
    layout = payables_layout(spark, root)
    encoding = job_params(spark, root).get("encoding", "ebcdic")
    return scan_records(feed_records(spark, root), layout, encoding=encoding, collapse_root=False, keep=("record_index",), engine="vectorized")


def read_feed_files(spark: SparkSession, root: str, record_length: int = 150) -> DataFrame:
    """Record slices of whole landed files, gzip files expanded; files that cannot be expanded are reported."""
    files = read_table(spark, root, "raw_feed_files").select(F.col("file_path").alias("path"), "content")
    return content_slices(files, record_length).withColumnRenamed("file_uri", "file_path")
