"""Reading the six raw extracts with their declared schemas.

Extracts arrive as Parquet files or as comma-separated text with a header
row. Either way columns are bound to the declared schema (by name for
Parquet, by position for CSV) and cast to the declared types; nothing is
trimmed, deduplicated or inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import BRONZE, EXTRACTS

CORRUPT = "_corrupt_record"

# File names of the extracts as the source systems deliver them as text.
CSV_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    base = source_dir.rstrip("/")
    if fmt == "parquet":
        return f"{base}/{name}.parquet"
    if fmt == "csv":
        return f"{base}/{CSV_FILES[name]}"
    raise ValueError(f"unsupported extract format {fmt!r}")


def read_extract(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Reads one extract bound to ``schema``.

    For CSV, rows that do not fit the schema are kept with NULL columns and
    their raw text in ``_corrupt_record``; for Parquet that column is NULL.
    Passing the schema to the reader binds Parquet columns by name without
    reading file footers to infer one.

    Text fields may hold line breaks, commas and quotes inside quotes, and an
    empty field is NULL whether quoted or not. As any line may go on inside quotes, one task
    reads a CSV file whole; large extracts should come as folders of several files.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path).withColumn(CORRUPT, F.lit(None).cast("string"))
    if fmt == "csv":
        with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType(), True)])
        rows = spark.read.csv(
            path,
            schema=with_corrupt,
            header=True,
            multiLine=True,
            escape='"',
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            enforceSchema=True,
        )
        texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
        return rows.select([F.nullif(c, F.lit("")).alias(c) if c in texts else c for c in rows.columns])
    raise ValueError(f"unsupported extract format {fmt!r}")


def write_csv_extracts(frames: dict[str, DataFrame], folder: str, rows_per_file: int = 1_000_000) -> None:
    """Writes extracts, by name, as the CSV folders that :func:`read_extract` reads back without loss.

    NULL and empty text both become an empty field. Existing files are not replaced.
    """
    for name, df in frames.items():
        df.select([F.col(c).cast("string").alias(c) for c in df.columns]).write.option("maxRecordsPerFile", rows_per_file).csv(
            extract_path(folder, name, "csv"),
            header=True,
            quoteAll=True,
            escape='"',
            nullValue="",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def _lazy_read(spark: SparkSession, path: str, schema: T.StructType, fmt: str):
    if fmt == "parquet":
        return lambda: spark.read.schema(schema).parquet(path)
    return lambda: read_extract(spark, path, schema, fmt).drop(CORRUPT)


class Extracts:
    """The six raw extracts as DataFrames with their declared columns, read on first use."""

    NAMES = {
        "crm_cust_info": "cust_info",
        "crm_prd_info": "prd_info",
        "crm_sales_details": "sales_details",
        "erp_cust_az12": "cust_az12",
        "erp_loc_a101": "loc_a101",
        "erp_px_cat_g1v2": "px_cat",
    }

    def __init__(self, readers: dict):
        self._readers = readers
        self._read: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self._readers[name]()
        return self._read[name]

    cust_info = property(lambda self: self._get("crm_cust_info"))
    prd_info = property(lambda self: self._get("crm_prd_info"))
    sales_details = property(lambda self: self._get("crm_sales_details"))
    cust_az12 = property(lambda self: self._get("erp_cust_az12"))
    loc_a101 = property(lambda self: self._get("erp_loc_a101"))
    px_cat = property(lambda self: self._get("erp_px_cat_g1v2"))

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Extracts:
        """The six extracts in ``source_dir`` (Parquet files or the CSV layout)."""
        return cls({name: _lazy_read(spark, extract_path(source_dir, name, fmt), BRONZE[name], fmt) for name in EXTRACTS})

    @classmethod
    def from_tables(cls, frames: dict[str, DataFrame]) -> Extracts:
        return cls({name: (lambda df=frames[name]: df) for name in EXTRACTS})

    def sample_sales(self, fraction: float, seed: int) -> Extracts:
        """The same extracts with each sales line kept independently with probability ``fraction``.

        A line is drawn by its file and its place there, so the sample does not
        depend on how Spark splits the files. The extracts have to be Parquet files.
        """
        place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
        drawn = F.pmod(place, F.lit(1 << 32)) < F.lit(fraction * (1 << 32))
        return Extracts({**self._readers, "crm_sales_details": lambda: self.sales_details.where(drawn)})

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in EXTRACTS}
