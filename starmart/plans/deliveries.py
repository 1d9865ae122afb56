"""Deliveries: extract rows that are added to the warehouse instead of replacing it.

A delivery brings new rows of some extracts. Sales lines, by far the largest
table, are only added: a delivery cleans and keys its own lines, and those earlier
ones that still wait for a customer or product unknown so far. The other tables are
small beside them and are rebuilt from their bronze tables, so that
newer records take over exactly as in a full refresh. Customers and products keep the surrogate keys
that they have; new ones continue the numbering.

All layers and the ledger of deliveries change in one step. A delivery that stops half-way
leaves no trace for readers and can be repeated; one that the ledger holds already changes nothing.
"""

from __future__ import annotations

import copy
import datetime as _dt
import time
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fold
from starmart.operators import assign_scan_keys
from starmart.plans.gold import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    Star,
    fact_columns,
    key_customers,
    key_products,
    look_up,
    sized_broadcast,
)
from starmart.plans.loads import (
    MAX_SET_ASIDE,
    QUARANTINE,
    LoadRejected,
    audit_rows,
    dimension_violations,
    fact_statistics,
    fact_violations,
    key_digest,
    reject_if_any,
    reject_impossible_dates,
    stage_extract,
)
from starmart.plans.silver import Silver, silver_sales
from starmart.schemas import BRONZE, EXTRACTS, GOLD, SILVER
from starmart.sources.extracts import CORRUPT, Extracts
from starmart.sources.warehouse import State, Warehouse

SALES = "crm_sales_details"
# Gold table of sales lines whose customer or product is still unknown, with their cleaned columns.
# A key that is found takes the place of the product number or customer id.
WAITING = "waiting_sales"


class _Delivery:
    """One delivery on its way: the tables as they will be, of which readers see nothing before the end."""

    def __init__(self, warehouse: Warehouse, base: State, as_of: _dt.datetime | _dt.date | None):
        self.warehouse, self.base = warehouse, base
        self.load_time = _dt.datetime.now()
        self.as_of = as_of or self.load_time
        self.next = State(base.number, copy.deepcopy(base.tables), base.deliveries)
        self.audit: list[tuple] = []
        last = max(base.deliveries.values(), key=lambda d: d["state"], default=None)
        # Full loads since the last delivery leave other parts; then every line is cleaned and keyed anew.
        self.last = last if last and self.parts("silver", SALES) == last["sales"] and self.parts("gold", "fact_sales") == last["fact"] else None

    def parts(self, layer: str, table: str) -> list[str]:
        return self.next.tables.get(layer, {}).get(table, [])

    def put(self, layer: str, table: str, parts: list[str]) -> None:
        self.next.tables.setdefault(layer, {})[table] = parts

    def read(self, layer: str, table: str) -> DataFrame:
        return self.warehouse.read(layer, table, self.next)

    def stage(self, layer: str, table: str, df: DataFrame, *observed: Column) -> tuple[str, dict]:
        started = time.perf_counter()
        part, seen = self.warehouse.stage(layer, table, df, *observed)
        self.audit.append((layer, table, int(seen["rows"]), time.perf_counter() - started))
        return part, seen

    def add_to_bronze(self, extracts: Mapping[str, DataFrame], max_set_aside: int) -> str:
        """Adds the delivered rows; returns the part with the sales lines."""
        spark, added = self.warehouse.spark, {}
        for name in EXTRACTS:
            rows = extracts.get(name)
            if rows is None:
                rows = spark.createDataFrame([], BRONZE[name])
            if CORRUPT not in rows.columns:
                rows = rows.withColumn(CORRUPT, F.lit(None).cast("string"))
            started = time.perf_counter()
            added[name], aside, seen = stage_extract(self.warehouse, name, rows)
            self.audit.append(("bronze", name, int(seen["rows"]), time.perf_counter() - started))
            self.put("bronze", name, [*self.parts("bronze", name), added[name]])
            quarantine = f"{QUARANTINE}_{name}"
            self.put("bronze", quarantine, [*self.parts("bronze", quarantine), aside])
            if seen["aside"] and (n := self.read("bronze", quarantine).count()) > max_set_aside:
                raise LoadRejected(f"bronze {name}: {n} rows set aside so far, more than {max_set_aside}")
        return added[SALES]

    def clean(self, delivered: str) -> DataFrame:
        """Adds the cleaned sales lines, rebuilds the other silver tables, and returns the lines without keys."""
        bronze = {name: self.read("bronze", name) for name in EXTRACTS}
        raw = self.warehouse.read_version("bronze", SALES, delivered) if self.last else bronze[SALES]
        reject_impossible_dates(raw)
        lines, _ = self.stage("silver", SALES, silver_sales(raw, self.load_time))
        self.put("silver", SALES, [*(self.parts("silver", SALES) if self.last else []), lines])
        silver = Silver.build(Extracts.from_tables(bronze), as_of=self.as_of, load_time=self.load_time)
        for name, attr in Silver.NAMES.items():
            if name != SALES:
                self.put("silver", name, [self.stage("silver", name, getattr(silver, attr))[0]])
        return self.warehouse.read_version("silver", SALES, lines)

    def dimensions(self) -> Star:
        """The star with keyed dimensions that passed the checks of a full gold load."""
        star = Star(Silver.from_tables({name: self.read("silver", name) for name in EXTRACTS}), validate=False)
        held = {t: self.read("gold", t) if self.parts("gold", t) else None for t in ("dim_customers", "dim_products")}
        customers = keep_keys(star.customers, held["dim_customers"], "customer_key", F.col("customer_id"), key_customers)
        products = keep_keys(star.products, held["dim_products"], "product_key", fold("product_number"), key_products)
        star.hold(
            dim_customers=customers.select("customer_key", *CUSTOMER_COLUMNS),
            dim_products=products.select("product_key", *PRODUCT_COLUMNS),
        )
        reject_if_any(dimension_violations(star))
        return star

    def add_to_gold(self, new: DataFrame, star: Star) -> dict:
        """Keys new and waiting lines, checks them and replaces the dimensions; returns the delivery's entry in the ledger.

        Lines meet the dimensions once: what comes of it is kept on the executors' disks until both of its halves are stored.
        """
        spark = self.warehouse.spark
        stamp = F.lit(self.load_time).cast("timestamp_ntz")
        keys = ("product_key", "customer_key")
        columns = ["sales_key", *[c for c in SILVER[SALES].names if c != "dwh_create_date"], *keys]
        known = self.read("gold", "fact_sales").count() if self.last else 0
        lines = assign_scan_keys(new, "sales_key").withColumn("sales_key", F.col("sales_key") + known)
        lines = lines.withColumns({key: F.lit(None).cast("long") for key in keys}).select(*columns)
        expected = spark.range(known + 1, known + new.count() + 1).select(F.col("id").alias("sales_key"))
        if self.last:
            waited = self.read("gold", WAITING).select(*columns)
            lines, expected = lines.unionByName(waited), expected.unionByName(waited.select("sales_key"))

        keyed = find_customers(find_products(lines, star), star).select(*columns).persist(StorageLevel.DISK_ONLY)
        waits = (F.col("product_key").isNull() & F.col("sls_prd_key").isNotNull()) | (
            F.col("customer_key").isNull() & F.col("sls_cust_id").isNotNull()
        )
        waiting, _ = self.stage("gold", WAITING, keyed.where(waits))
        self.put("gold", WAITING, [waiting])

        staged = {}
        for name, rows in (("complete", keyed.where(~waits)), ("waiting", self.read("gold", WAITING))):
            fact = fact_columns(rows, stamp).select(*GOLD["fact_sales"].names)
            staged[name] = self.stage("gold", "fact_sales", fact, *fact_statistics())
        keyed.unpersist()
        self._check_keys([seen for _, seen in staged.values()], expected)
        parts = [part for part, _ in staged.values()]
        reject_if_any(fact_violations(star, spark.read.parquet(*[f"{self.warehouse.root}/gold/fact_sales/{p}" for p in parts])))
        earlier = [p for p in self.parts("gold", "fact_sales") if p != self.last["waiting"]] if self.last else []
        self.put("gold", "fact_sales", [*earlier, *parts])
        for name in ("dim_customers", "dim_products"):
            table = getattr(star, name).withColumn("dwh_create_date", stamp).select(*GOLD[name].names)
            self.put("gold", name, [self.stage("gold", name, table)[0]])
        return {
            "state": self.base.number + 1,
            "sales": self.parts("silver", SALES),
            "fact": self.parts("gold", "fact_sales"),
            "waiting": staged["waiting"][0],
        }

    @staticmethod
    def _check_keys(seen: list[dict], expected: DataFrame) -> None:
        """Every line got exactly one row with its own sales key and an order number that fits."""
        want = expected.agg(F.count("sales_key").alias("rows"), F.coalesce(key_digest("sales_key"), F.lit(0)).alias("digest")).first()
        digest = 0
        for part in seen:
            digest ^= part["digest"] or 0
        if sum(part["rows"] for part in seen) != want["rows"] or digest != want["digest"]:
            raise LoadRejected("gold load rejected; sales lines were lost or repeated by the key lookups")
        for problem in ("null_order_numbers", "wide_order_numbers"):
            if any(part[problem] for part in seen):
                raise LoadRejected(f"gold load rejected; {problem.replace('_', ' ')}: {sum(part[problem] for part in seen)}")


def keep_keys(
    rows: DataFrame, held: DataFrame | None, key: str, identity: Column, number: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``rows`` with the keys that ``held`` has for the same ``identity``; new rows are numbered on from the highest."""
    if held is None:
        return number(rows)
    known = held.select(identity.alias("_known"), key)
    found = rows.join(known, identity == F.col("_known"), "left").drop("_known").checkpoint()
    highest = held.agg(F.max(key)).first()[0] or 0
    new = number(found.where(F.col(key).isNull()).drop(key)).withColumn(key, F.col(key) + highest)
    return found.where(F.col(key).isNotNull()).unionByName(new)


def find_products(lines: DataFrame, star: Star) -> DataFrame:
    """``lines`` with the ``product_key`` of those that have none yet.

    A key is never taken back, so lines that have theirs are not looked up again, nor do they carry their product number on.
    """
    products = star.dim_products.select(fold("product_number").alias("_pk"), F.col("product_key").alias("_found"))
    missing = F.col("product_key").isNull() & F.col("sls_prd_key").isNotNull()
    asked = lines.where(missing)
    found = look_up(asked, fold("sls_prd_key"), products, "_pk", star.dim_rows("products"), asked)
    number = F.when(F.col("_found").isNull(), F.col("sls_prd_key"))
    found = found.withColumns({"product_key": F.col("_found"), "sls_prd_key": number}).drop("_pk", "_found")
    return found.unionByName(lines.where(~missing))


def find_customers(lines: DataFrame, star: Star) -> DataFrame:
    """``lines`` with the ``customer_key`` of those that have none yet; only the others keep their customer id."""
    customers = star.dim_customers.select(F.col("customer_id").alias("_ck"), F.col("customer_key").alias("_found"))
    found = lines.join(sized_broadcast(customers, star.dim_rows("customers")), F.col("sls_cust_id") == F.col("_ck"), "left")
    key = F.coalesce("customer_key", "_found")
    return found.withColumns({"customer_key": key, "sls_cust_id": F.when(key.isNull(), F.col("sls_cust_id"))}).drop("_ck", "_found")


def load_delivery(
    warehouse: Warehouse,
    delivery: str,
    extracts: Mapping[str, DataFrame],
    as_of: _dt.datetime | _dt.date | None = None,
    max_set_aside: int = MAX_SET_ASIDE,
) -> DataFrame:
    """Adds a delivery's rows, by extract name, to the warehouse and returns audit rows as a full load does.

    ``delivery`` names it; if the ledger has that name already, nothing happens and
    no rows return. Extracts may be missing. The tables equal those of a full refresh over all
    rows so far, but for surrogate keys and load times, and pass the same checks: a violation raises
    :class:`LoadRejected` and changes nothing. So does another writer that publishes
    meanwhile (:class:`~starmart.sources.warehouse.Superseded`); the delivery can then be repeated. On an empty
    warehouse the first delivery loads everything. A full bronze load starts a new ledger.
    """
    base = warehouse.state()
    if delivery in base.deliveries:
        return audit_rows(warehouse.spark, [])
    warehouse.create_layers()
    run = _Delivery(warehouse, base, as_of)
    lines = run.clean(run.add_to_bronze(extracts, max_set_aside))
    entry = run.add_to_gold(lines, run.dimensions())
    # Only the newest entry needs the parts that it left.
    ledger = {name: {"state": d["state"]} for name, d in base.deliveries.items()}
    warehouse.commit(run.next.tables, deliveries={**ledger, delivery: entry}, base=base)
    return audit_rows(warehouse.spark, run.audit)


def named_sales(star: Star) -> DataFrame:
    """Every line of a stored fact with the customer and product that its keys stand for."""
    customers = star.dim_customers.select("customer_key", "customer_id", "country")
    products = star.dim_products.select("product_key", "product_number", "category")
    rows = star.fact().drop("sales_key", "dwh_create_date")
    rows = rows.join(sized_broadcast(customers, star.dim_rows("customers")), "customer_key", "left")
    rows = rows.join(sized_broadcast(products, star.dim_rows("products")), "product_key", "left")
    return rows.select(
        *["order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date"],
        *["sales_amount", "quantity", "price", "customer_id", "country", "product_number", "category"],
    )
