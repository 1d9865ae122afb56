"""Layer loads: bronze from the extracts, silver from bronze, gold from silver.

Every load fully replaces its tables and returns audit rows
``(layer, table_name, row_count, seconds)``. Each load validates first and
writes only when validation passes, so a rejected load leaves the previous
tables of its layer as they were. Row counts are observed during the writes.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions import char_length, fold, impossible_int_date
from starmart.operators import check_foreign_key, check_primary_key, check_unique, row_too_wide
from starmart.plans.gold import Star
from starmart.plans.silver import Silver
from starmart.schemas import AUDIT, BRONZE, EXTRACTS, GOLD, TEXT_WIDTH, text_columns
from starmart.sources.extracts import CORRUPT, Extracts, extract_path, read_extract
from starmart.sources.warehouse import Warehouse

# Rows of one extract that may be set aside before its load fails.
MAX_SET_ASIDE = 10
QUARANTINE = "quarantine"


class LoadRejected(RuntimeError):
    """A layer load found invalid data and wrote nothing."""


def audit_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """What a load wrote: layer, table, rows and seconds."""
    return spark.createDataFrame(rows, AUDIT)


def stage_extract(warehouse: Warehouse, name: str, df: DataFrame, *observed: Column) -> tuple[str, str, dict]:
    """Writes the good rows of an extract and those set aside; returns both parts and the counts ``rows`` and ``aside``.

    Rows set aside are counted while the good ones are written, and the extract is
    read again only if there are any.
    """
    columns = BRONZE[name].names
    bad = F.col(CORRUPT).isNotNull() | row_too_wide(text_columns(BRONZE[name]), TEXT_WIDTH)
    counts = Observation(f"aside_{name}_{uuid.uuid4().hex}")
    good = df.observe(counts, F.count_if(bad).alias("aside")).where(~bad).select(*columns)
    part, seen = warehouse.stage("bronze", name, good, *observed)
    n = counts.get["aside"]
    aside, _ = warehouse.stage("bronze", f"{QUARANTINE}_{name}", df.where(bad if n else F.lit(False)))
    return part, aside, {**seen, "aside": n}


def _load_extracts(warehouse: Warehouse, source_dir: str, fmt: str, max_set_aside: int) -> dict[str, dict]:
    """Replaces the bronze tables; returns ``rows``, ``aside``, ``nulls`` and ``seconds`` of each."""
    warehouse.create_layers()
    loaded, versions = {}, {}
    for name in EXTRACTS:
        started = time.perf_counter()
        df = read_extract(warehouse.spark, extract_path(source_dir, name, fmt), BRONZE[name], fmt)
        nulls = sum((F.count_if(F.col(c).isNull()) for c in BRONZE[name].names), F.lit(0)).alias("nulls")
        versions[name], aside, seen = stage_extract(warehouse, name, df, nulls)
        versions[f"{QUARANTINE}_{name}"] = aside
        if seen["aside"] > max_set_aside:
            warehouse.publish("bronze", {f"{QUARANTINE}_{name}": aside})
            raise LoadRejected(f"bronze {name}: {seen['aside']} rows set aside, more than {max_set_aside}")
        loaded[name] = {**seen, "seconds": time.perf_counter() - started}
    # Whole extracts replace whatever deliveries brought before.
    warehouse.commit({"bronze": {table: [part] for table, part in versions.items()}}, deliveries={})
    return loaded


def load_bronze(
    warehouse: Warehouse, source_dir: str, fmt: str = "parquet", max_set_aside: int = MAX_SET_ASIDE
) -> DataFrame:
    """Loads the six extracts into bronze tables, values unchanged.

    A row that does not fit the schema (CSV) or holds text longer than the
    declared width is set aside in a quarantine table instead. More than
    ``max_set_aside`` such rows in one extract fail the load: only that
    quarantine table is published then. Otherwise all tables change together.
    """
    loaded = _load_extracts(warehouse, source_dir, fmt, max_set_aside)
    return audit_rows(warehouse.spark, [("bronze", name, int(seen["rows"]), seen["seconds"]) for name, seen in loaded.items()])


def load_bronze_csv(warehouse: Warehouse, source_dir: str, max_set_aside: int = MAX_SET_ASIDE) -> DataFrame:
    """As :func:`load_bronze`, from CSV files; returns how many rows and NULLs each table holds and how many rows went aside."""
    loaded = _load_extracts(warehouse, source_dir, "csv", max_set_aside)
    return warehouse.spark.createDataFrame(
        [(name, int(seen["rows"]), int(seen["aside"]), int(seen["nulls"] or 0)) for name, seen in loaded.items()],
        "table_name string, row_count long, rows_set_aside long, null_values long",
    )


def read_layer(warehouse: Warehouse, layer: str) -> dict[str, DataFrame]:
    """The layer's tables of one moment, also while another load replaces them."""
    state = warehouse.state()
    return {name: warehouse.read(layer, name, state) for name in EXTRACTS}


def reject_impossible_dates(sales: DataFrame) -> None:
    """Fails the load if an eight-digit sales date is no calendar date."""
    impossible = sales.where(
        impossible_int_date("sls_order_dt") | impossible_int_date("sls_ship_dt") | impossible_int_date("sls_due_dt")
    )
    if not impossible.isEmpty():
        raise LoadRejected("silver crm_sales_details: an 8-digit sales date is no calendar date")


def load_silver(
    warehouse: Warehouse, as_of: _dt.datetime | _dt.date | None = None, load_time: _dt.datetime | None = None
) -> DataFrame:
    """Rebuilds the six silver tables from bronze with one load timestamp.

    An eight-digit sales date that is no calendar date fails the load before
    any silver table is replaced.
    """
    spark = warehouse.spark
    load_time = load_time or _dt.datetime.now()
    bronze = Extracts.from_tables(read_layer(warehouse, "bronze"))
    reject_impossible_dates(bronze.sales_details)
    silver = Silver.build(bronze, as_of=as_of or load_time, load_time=load_time)
    rows, versions = [], {}
    for name, df in silver.by_name().items():
        started = time.perf_counter()
        versions[name], seen = warehouse.stage("silver", name, df)
        rows.append(("silver", name, int(seen["rows"]), time.perf_counter() - started))
    warehouse.publish("silver", versions)
    return audit_rows(spark, rows)


def _dimension_stats(df: DataFrame, table: str, key: str, required: list[str], texts: list[str]) -> DataFrame:
    """One aggregation over a keyed dimension; a row (with its statistics) only if something is wrong."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keyed"),
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
        *[F.count_if(char_length(F.col(c)) > TEXT_WIDTH).alias(f"wide_{c}") for c in texts],
    ]
    stats = df.agg(*aggs)
    keys_ok = (F.col("rows") == 0) | (
        (F.col("keyed") == F.col("rows")) & (F.col("lo") == 1) & (F.col("hi") == F.col("rows"))
    )
    bad = ~keys_ok
    for c in [*[f"null_{c}" for c in required], *[f"wide_{c}" for c in texts]]:
        bad = bad | (F.col(c) > 0)
    return stats.where(bad).select(F.lit(table).alias("table_name"), F.to_json(F.struct(*stats.columns)).alias("stats"))


def dimension_violations(star: Star) -> dict[str, DataFrame]:
    """Checks of the two dimensions; each DataFrame must be empty."""
    return {
        "keys, required columns and widths": _dimension_stats(
            star.dim_customers, "dim_customers", "customer_key", ["customer_id"], text_columns(GOLD["dim_customers"])
        ).unionByName(
            _dimension_stats(
                star.dim_products,
                "dim_products",
                "product_key",
                ["product_id", "product_number"],
                text_columns(GOLD["dim_products"]),
            )
        ),
        "unique surrogate keys": check_primary_key(star.dim_customers, "customer_key", "dim_customers").unionByName(
            check_primary_key(star.dim_products, "product_key", "dim_products")
        ),
        "unique business keys": check_unique(star.dim_customers, F.col("customer_id"), "dim_customers").unionByName(
            check_unique(star.dim_products, fold("product_number"), "dim_products")
        ),
    }


def key_digest(column: str) -> Column:
    """Hashes of all keys combined, in any order."""
    return F.bit_xor(F.xxhash64(F.col(column).cast("long")))


def fact_statistics() -> list:
    """Aggregates observed while the fact is staged: key range and digest, NULL and over-wide order numbers."""
    return [
        key_digest("sales_key").alias("digest"),
        F.count("sales_key").alias("keyed"),
        F.min("sales_key").alias("lo"),
        F.max("sales_key").alias("hi"),
        F.count_if(F.col("order_number").isNull()).alias("null_order_numbers"),
        F.count_if(char_length(F.col("order_number")) > TEXT_WIDTH).alias("wide_order_numbers"),
    ]


def fact_problems(spark: SparkSession, stats: dict) -> list[str]:
    """Violations shown by the staged fact's statistics.

    Keys are exactly 1..N if there are N of them and their digest is that of
    1..N, so repeated keys show without a shuffle of every key.
    """
    problems = []
    rows = stats["rows"]
    dense = spark.range(1, rows + 1).agg(key_digest("id")).first()[0]
    if rows and not (stats["keyed"] == rows and stats["lo"] == 1 and stats["hi"] == rows and stats["digest"] == dense):
        problems.append(f"sales keys are not 1..{rows}: {stats}")
    if stats["null_order_numbers"]:
        problems.append(f"{stats['null_order_numbers']} fact rows without an order number")
    if stats["wide_order_numbers"]:
        problems.append(f"{stats['wide_order_numbers']} order numbers wider than {TEXT_WIDTH} characters")
    return problems


def fact_violations(star: Star, fact: DataFrame) -> dict[str, DataFrame]:
    """Foreign-key checks of a fact against its dimensions; each DataFrame must be empty."""
    return {
        "foreign keys": check_foreign_key(fact, "product_key", star.dim_products, "product_key", "product_key").unionByName(
            check_foreign_key(fact, "customer_key", star.dim_customers, "customer_key", "customer_key")
        ),
    }


def reject_if_any(checks: dict[str, DataFrame], sample: int = 20) -> None:
    """Evaluates all checks in one job and rejects the load if any returns a row."""
    found = None
    for check, df in checks.items():
        rows = df.select(F.lit(check).alias("check"), F.to_json(F.struct(*df.columns)).alias("detail"))
        found = rows if found is None else found.unionByName(rows)
    problems = found.limit(sample).collect()
    if problems:
        raise LoadRejected("gold load rejected; " + "; ".join(f"{r['check']}: {r['detail']}" for r in problems))


def load_gold(warehouse: Warehouse, load_time: _dt.datetime | None = None) -> DataFrame:
    """Builds the star from silver, checks it, then replaces the three gold tables.

    The dimensions are built without the in-plan guards so that every
    violation is reported by name, and checked first (so the fact lookups
    cannot fan out). The fact is computed once, as an unpublished version; its
    key, NULL and width statistics are observed during that write, its
    foreign keys are checked on the staged key columns, and the staged rows
    are what gets published. Any violation rejects the load and leaves all three
    previous gold tables intact.
    """
    spark = warehouse.spark
    stamp = F.lit(load_time or _dt.datetime.now()).cast("timestamp_ntz")
    silver = Silver.from_tables(read_layer(warehouse, "silver"))
    star = Star(silver, validate=False)
    reject_if_any(dimension_violations(star))
    started = time.perf_counter()
    fact = star.fact(with_key=True, checked=True).withColumn("dwh_create_date", stamp).select(*GOLD["fact_sales"].names)
    version, seen = warehouse.stage("gold", "fact_sales", fact, *fact_statistics())
    problems = fact_problems(spark, seen)
    if problems:
        raise LoadRejected("gold load rejected; " + "; ".join(problems))
    staged = warehouse.read_version("gold", "fact_sales", version)
    reject_if_any(fact_violations(star, staged))
    fact_row = ("gold", "fact_sales", int(seen["rows"]), time.perf_counter() - started)
    rows, versions = [], {"fact_sales": version}
    for name, df in {"dim_customers": star.dim_customers, "dim_products": star.dim_products}.items():
        started = time.perf_counter()
        out = df.withColumn("dwh_create_date", stamp).select(*GOLD[name].names)
        versions[name], seen = warehouse.stage("gold", name, out)
        rows.append(("gold", name, int(seen["rows"]), time.perf_counter() - started))
    rows.append(fact_row)
    warehouse.publish("gold", versions)
    return audit_rows(spark, rows)


def refresh_warehouse(
    warehouse: Warehouse, source_dir: str, fmt: str = "parquet", as_of: _dt.datetime | _dt.date | None = None
) -> DataFrame:
    """Runs the bronze, silver and gold loads in order; a failed layer stops the run.

    Every load is a full replacement computed only from its inputs, so after
    a stop at any point, running again from the start converges to the
    tables of one uninterrupted run.
    """
    run_time = _dt.datetime.now()
    bronze = load_bronze(warehouse, source_dir, fmt)
    silver = load_silver(warehouse, as_of=as_of or run_time, load_time=run_time)
    gold = load_gold(warehouse, load_time=run_time)
    rows = bronze.collect() + silver.collect() + gold.collect()
    return audit_rows(warehouse.spark, [tuple(r) for r in rows])


def stored_star(warehouse: Warehouse) -> Star:
    """The star as last written by a gold load, all three tables of the same one."""
    state = warehouse.state()
    return Star.stored(*(warehouse.read("gold", t, state) for t in ("dim_customers", "dim_products", "fact_sales")))
