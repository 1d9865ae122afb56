"""The warehouse's storage: layers of Parquet tables that change in single steps.

Each layer (bronze, silver, gold) is a database. Every write goes to a part folder
of its own, ``<root>/<layer>/<table>/<part>``, and a table is the list of parts that
the newest list in ``<root>/_versions`` names for it. A full load replaces a table's
parts; an incremental one adds some. A new list appears under the next free number,
which only one writer can take: whoever comes second reads the newest list and
tries again on top of it, so no write loses the tables of another. A write that fails,
or one that runs beside another, never touches rows that readers see, and tables of
several layers can change together. Superseded parts stay until the
storage's own retention removes them, since readers may still use them.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


class Superseded(RuntimeError):
    """Another writer changed the warehouse since the state that a change was built on."""


@dataclass(frozen=True)
class State:
    """All tables at one moment: their parts by layer and table, and the deliveries that they hold."""

    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    deliveries: dict[str, dict] = field(default_factory=dict)


class Warehouse:
    """Locations, writes and publishing of the warehouse's tables."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "starmart_"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> Warehouse:
        """A warehouse inside the session's warehouse directory, one per source folder."""
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{base}/starmart-{tag}")

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def _file(self, path: str):
        """A Hadoop path and its file system, which may be any that Spark can write to."""
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file, file.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def state(self) -> State:
        """The newest published list."""
        folder, fs = self._file(f"{self.root}/_versions")
        if not fs.exists(folder):
            return State()
        lists = [file.getPath() for file in fs.listStatus(folder) if file.getPath().getName().endswith(".json")]
        if not lists:
            return State()
        newest = max(lists, key=lambda path: path.getName())
        stream = fs.open(newest)
        try:
            return State(int(newest.getName().removesuffix(".json")), **json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def _take_number(self, state: State) -> bool:
        """Writes ``state`` under its number, unless that number is taken."""
        folder, fs = self._file(f"{self.root}/_versions")
        fs.mkdirs(folder)
        draft, _ = self._file(f"{self.root}/_versions/{uuid.uuid4().hex}.draft")
        final, _ = self._file(f"{self.root}/_versions/{state.number:012d}.json")
        stream = fs.create(draft, False)
        content = {"tables": state.tables, "deliveries": state.deliveries}
        stream.write(bytearray(json.dumps(content, indent=1, sort_keys=True).encode()))
        stream.close()
        local = fs.resolvePath(draft).toUri()
        if local.getScheme() == "file":
            # A rename replaces an existing local file; a link never does.
            try:
                os.link(local.getPath(), os.path.join(os.path.dirname(local.getPath()), final.getName()))
                taken = True
            except FileExistsError:
                taken = False
        else:
            taken = not fs.exists(final) and fs.rename(draft, final)
        fs.delete(draft, False)
        return taken

    def commit(
        self,
        tables: Mapping[str, Mapping[str, Sequence[str]]],
        deliveries: Mapping[str, dict] | None = None,
        base: State | None = None,
    ) -> None:
        """Makes the given parts the tables of their layers, all in one step; other tables stay.

        ``deliveries`` replaces the ledger of deliveries. With ``base``, the change only
        holds for that state: if another writer was faster, :class:`Superseded` is raised.
        """
        while True:
            now = self.state()
            if base is not None and now.number != base.number:
                raise Superseded(f"the warehouse moved from state {base.number} to {now.number}")
            merged = {layer: dict(held) for layer, held in now.tables.items()}
            for layer, changed in tables.items():
                merged.setdefault(layer, {}).update({table: list(parts) for table, parts in changed.items()})
            ledger = now.deliveries if deliveries is None else dict(deliveries)
            if self._take_number(State(now.number + 1, merged, ledger)):
                break
        for layer, changed in tables.items():
            if self.spark.catalog.databaseExists(self.database(layer)):
                for table in changed:
                    self._register(layer, table)

    def _register(self, layer: str, table: str) -> None:
        """Points the catalog's view of a table to its parts.

        The catalog replaces a view in two steps, between which another writer may
        have created or dropped it; then the newest parts are registered again.
        """
        while True:
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in self.current(layer)[table])
            try:
                self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database(layer)}`.`{table}` AS {parts}")
                return
            except AnalysisException as error:
                if error.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
                    raise

    def current(self, layer: str) -> dict[str, list[str]]:
        """Folders of each table of the layer, as last published."""
        return self.paths(self.state(), layer)

    def paths(self, state: State, layer: str) -> dict[str, list[str]]:
        """Folders of each table of the layer in ``state``."""
        tables = state.tables.get(layer, {})
        return {table: [f"{self.root}/{layer}/{table}/{part}" for part in parts] for table, parts in tables.items()}

    def create_layers(self) -> None:
        """Creates the three layer namespaces if absent."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
            )

    def exists(self, layer: str, table: str) -> bool:
        return table in self.current(layer)

    def read(self, layer: str, table: str, state: State | None = None) -> DataFrame:
        """The table's rows, as last published or as of ``state``."""
        try:
            return self.spark.read.parquet(*self.paths(state or self.state(), layer)[table])
        except KeyError:
            raise LookupError(f"{self.database(layer)}.{table} has not been loaded") from None

    def recreate_table(self, layer: str, table: str, schema) -> None:
        """Replaces a table by an empty one with the declared schema."""
        self.overwrite(layer, table, self.spark.createDataFrame([], schema))

    def stage(self, layer: str, table: str, df: DataFrame, *observed: Column) -> tuple[str, dict]:
        """Writes ``df`` as a new, unpublished part; returns it and what the write observed, ``rows`` at least.

        Tables are kept in every layer and rewritten by each full load, so they are compressed with Zstandard.
        """
        part = uuid.uuid4().hex
        obs = Observation(f"{layer}_{table}_{part}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"), *observed)
        counted.write.option("compression", "zstd").parquet(f"{self.root}/{layer}/{table}/{part}")
        return part, obs.get

    def read_version(self, layer: str, table: str, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{layer}/{table}/{part}")

    def publish(self, layer: str, parts: dict[str, str]) -> None:
        """Makes one staged part each the content of the layer's tables, all in one step; its other tables stay."""
        self.commit({layer: {table: [part] for table, part in parts.items()}})

    def overwrite(self, layer: str, table: str, df: DataFrame) -> int:
        """Replaces one table's rows with ``df`` and returns the number of rows, observed during the write."""
        version, seen = self.stage(layer, table, df)
        self.publish(layer, {table: version})
        return int(seen["rows"])
