"""The interaction store and the model store.

Both are folders of Parquet by default.

Interaction store layout::

    <root>/gen=<g>/load=<load id>/part-*.parquet

A generation is a complete copy of the store; readers take the newest one
with a ``_COMPLETE`` marker, so replacing the whole store (an overwrite or a
compaction) writes generation ``g + 1`` and never shows a reader a mix of old
and new rows. Within a generation each load (the history, a backfill, one
streamed micro-batch) is its own partition, written with dynamic partition
overwrite: writing a load again replaces it, which makes a replayed stream
batch idempotent.

A generation may be grouped by customer: its files are then bucketed, each customer's rows in
one of ``_parts`` buckets, and so are the files of all later loads. Spark reads such a store
already partitioned by customer, so training needs no shuffle of the stored views.

A generation also keeps small lists beside its data: ``_merged``, the loads that it
holds under another name, and ``_erased``, the tables of customers whose rows no
load may bring back (``<root>/erased-<id>/``, with hashes instead of names). Before a new
generation takes over the last loads, the old one is marked as closed. A load that finds it
closed after its own write may have come too late to be taken over, and is written
again once the new generation is there.

Model store layout::

    <root>/version=<n>/model/        p1, p2, value, and co, n1, n2 where the counts are kept
    <root>/version=<n>/products/     product, n (only with the counts)
    <root>/version=<n>/serving/      product, rank, item, value (top-k table)
    <root>/version=<n>/texts/        product, text (the top-k list as a response shows it)
    <root>/version=<n>/fallback/     rank, item, value (cold-start list)
    <root>/version=<n>/_COMPLETE

A version is served only once its marker exists, after all its tables are
written, so a failed refresh leaves the last good version current. Who reads
several tables takes :meth:`ModelStore.current_path` once and passes it to each
read, so that a version published meanwhile is not mixed in.

Both stores keep replaced generations and versions until ``remove_replaced`` is
called, since a job may still read them. It removes what the same store object has
written, and returns the paths of older ones, which are left to whoever runs the jobs.

Other formats (a database over JDBC, a document store connector) go through
:func:`read_collection` and :func:`overwrite_collection`.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.sources import fs

HISTORY_LOAD = "history"
STORE_SCHEMA = "customer STRING, product STRING, load STRING"
MODEL_SCHEMA = "p1 STRING, p2 STRING, value DOUBLE"
COUNTED_SCHEMA = "p1 STRING, p2 STRING, co BIGINT, n1 BIGINT, n2 BIGINT, value DOUBLE"
PRODUCTS_SCHEMA = "product STRING, n BIGINT"
TEXTS_SCHEMA = "product STRING, text STRING"
SERVING_SCHEMA = "product STRING, rank BIGINT, item STRING, value DOUBLE"
FALLBACK_SCHEMA = "rank BIGINT, item STRING, value DOUBLE"
_SETTING = threading.Lock()  # held while a session setting is changed
_GEN = re.compile(r"^gen=(\d+)$")
_VERSION = re.compile(r"^version=(\d+)$")


def read_collection(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                    **options) -> DataFrame:
    """Read a whole stored collection through any Spark data source."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path else reader.load()


def overwrite_collection(df: DataFrame, fmt: str = "parquet", path: str | None = None,
                         **options) -> None:
    """Replace a stored collection through any Spark data source."""
    writer = df.write.format(fmt).options(**options).mode("overwrite")
    if path:
        writer.save(path)
    else:
        writer.save()


class InteractionStore:
    """Append-mostly store of ``customer, product`` rows, kept with repeats and nulls."""

    def __init__(self, spark: SparkSession, root: str, wait_seconds: float = 600.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.wait_seconds = wait_seconds
        self._made: set[str] = set()

    def _generations(self, complete: bool = True) -> list[int]:
        gens = []
        for name in fs.list_dirs(self.spark, self.root):
            m = _GEN.match(name)
            if m and (not complete or fs.exists(self.spark, f"{self.root}/{name}/_COMPLETE")):
                gens.append(int(m.group(1)))
        return sorted(gens)

    def _current(self) -> str | None:
        gens = self._generations()
        return f"{self.root}/gen={gens[-1]}" if gens else None

    def exists(self) -> bool:
        """True once a complete generation exists."""
        return self._current() is not None

    def read(self) -> DataFrame:
        """Every stored row of the current generation: ``customer, product``."""
        return self.read_all().select("customer", "product")

    def read_load(self, load: str) -> DataFrame:
        """The rows of one load of the current generation."""
        return self.read_all().where(F.col("load") == F.lit(load)).select("customer", "product")

    def read_all(self) -> DataFrame:
        """Every stored row with its ``load`` id."""
        cur = self._current()
        if cur is None:
            raise FileNotFoundError(f"no interaction store at {self.root}")
        # The schema is given so that a generation holding no rows (no data
        # files, only markers) reads as an empty table.
        if self.parts(cur):
            return self._read_grouped(cur)
        return self.spark.read.schema(STORE_SCHEMA).option("basePath", cur).parquet(cur)

    def parts(self, generation: str | None = None) -> int:
        """Into how many parts a generation, by default the current one, is grouped by customer; 0 if it is not."""
        return int((fs.read_lines(self.spark, f"{generation or self._current()}/_parts") or ["0"])[0])

    def read_parts(self) -> DataFrame:
        """Every row of a grouped store with the number of its part: ``customer, product, part``."""
        return self.read().withColumn("part", F.pmod(F.hash("customer"), F.lit(self.parts())))

    def _read_grouped(self, generation: str) -> DataFrame:
        """A generation's rows, known to Spark as bucketed by customer.

        Only tables can be, so one is made over the files and dropped again. The frame goes on without
        it, as the setting makes Spark list the partitions from the files.
        """
        name, setting = f"covisit_{uuid.uuid4().hex}", "spark.sql.hive.manageFilesourcePartitions"
        with _SETTING:
            before = self.spark.conf.get(setting)
            self.spark.conf.set(setting, "false")
            try:
                self.spark.sql(f"CREATE TABLE {name} ({STORE_SCHEMA}) USING parquet PARTITIONED BY (load) CLUSTERED BY "
                               f"(customer) INTO {self.parts(generation)} BUCKETS LOCATION '{generation}'")
                rows = self.spark.table(name)
                self.spark.sql(f"DROP TABLE {name}")
                return rows
            finally:
                self.spark.conf.set(setting, before)

    def loads(self) -> list[str]:
        """Load ids of the current generation."""
        cur = self._current()
        return sorted(n.split("=", 1)[1] for n in fs.list_dirs(self.spark, cur or self.root)
                      if n.startswith("load="))

    def erased(self, generation: str | None = None) -> DataFrame | None:
        """``_hash`` (SHA-256) of the customers erased from a generation, by default the current one; None without any."""
        tables = fs.read_lines(self.spark, f"{generation or self._current()}/_erased")
        return self.spark.read.schema("_hash STRING").parquet(
            *[f"{self.root}/{t}" for t in tables]).distinct() if tables else None

    def _write(self, df: DataFrame, target: str, load: str, mode: str) -> None:
        rows = df.select(F.col("customer").cast("string"), F.col("product").cast("string"))
        erased = self.erased(target)
        if erased is not None:
            rows = rows.join(erased, F.sha2("customer", 256) == F.col("_hash"), "left_anti")
        rows = rows.withColumn("load", F.lit(load))
        parts = self.parts(target)
        writer = (rows.repartition(parts, "customer") if parts else rows).write.mode(
            "overwrite" if parts else mode).option("partitionOverwriteMode", "dynamic").partitionBy("load")
        with fs.shuffles_removed(df.sparkSession):
            if parts:  # buckets are written through a table, which is dropped again; its files stay
                name = f"covisit_{uuid.uuid4().hex}"
                writer.bucketBy(parts, "customer").option("path", target).format("parquet").saveAsTable(name)
                self.spark.sql(f"DROP TABLE {name}")
            else:
                writer.parquet(target)

    def put(self, df: DataFrame, load: str) -> None:
        """Write ``df`` as load ``load`` of the current generation, replacing that load.

        Creates the store (generation 0) when it does not exist yet. A load that a
        consolidation has merged is left out: its rows are stored already, and a
        stream that replays the batch must not add them again. Rows of erased customers
        are left out too. A load that arrives while the store is rewritten is neither
        lost nor doubled.
        """
        if "/" in load or "=" in load:
            raise ValueError(f"bad load id {load!r}")
        current = self._current()
        if current is None:
            self.replace(df, load)
            return
        new = load not in self.loads()
        while load not in fs.read_lines(self.spark, f"{current}/_merged"):
            try:
                self._write(df, current, load, "overwrite")
            except Exception:
                if self._current() == current:
                    raise  # else the generation was replaced and removed during the write
            if self._current() == current and not self._closed(current):
                return
            current = self._next_after(current)
            if new and load in self.loads():
                return  # it came in time to be taken over, and others may be reading it

    def _closed(self, generation: str) -> bool:
        closing, opening = (fs.read_lines(self.spark, f"{generation}/{n}") for n in ("_CLOSED", "_OPENED"))
        return closing != opening

    def _next_after(self, closed: str) -> str:
        """The generation that takes over from a closed one, or the same one if it was opened again."""
        end = time.monotonic() + self.wait_seconds
        while (current := self._current()) == closed and self._closed(closed):
            if time.monotonic() > end:
                raise TimeoutError(f"{closed} is closed, but no generation has taken over from it. If the job that "
                                   "rewrote the store has ended, call reopen()")
            time.sleep(0.2)
        return current

    def reopen(self) -> None:
        """Accept loads again after a job that rewrote the store was killed while it took over the last ones."""
        current = self._current()
        fs.write_lines(self.spark, f"{current}/_OPENED", fs.read_lines(self.spark, f"{current}/_CLOSED"))

    def rewrite(self, change: Callable[[DataFrame], DataFrame], load: str, erase: DataFrame | None = None,
                parts: int | None = None) -> None:
        """Replace the loads stored now by ``change`` of their rows, as one load.

        Their ids are recorded, so that :meth:`put` ignores a replay of one. The customers
        of ``erase`` lose all rows, and no later load brings them back. ``parts`` groups the store by
        customer into so many parts (0: no longer); by default it stays as it is.
        """
        current, loads = self._current(), self.loads()
        rows = self.read_all().where(F.col("load").isin(loads)).select("customer", "product")
        self.replace(change(rows), load, loads + fs.read_lines(self.spark, f"{current}/_merged"), loads, erase, parts)

    def replace(self, df: DataFrame, load: str = "base", merged: list[str] | None = None,
                before: list[str] | None = None, erase: DataFrame | None = None, parts: int | None = None) -> None:
        """Replace the whole store with ``df`` as a new generation.

        The generation becomes visible only when its marker is written, after
        the data has committed. Loads that were appended meanwhile (that are not
        in ``before``, by default the loads at the start) are carried over. One job
        at a time may replace the store.
        """
        current = self._current()
        if before is None:
            before = self.loads() if current else []
        gens = self._generations(complete=False)
        target = f"{self.root}/gen={(gens[-1] + 1) if gens else 0}"
        self._made.add(target)
        erased = fs.read_lines(self.spark, f"{current}/_erased") if current else []
        if erase is not None:
            erased.append(new_load_id("erased"))
            erase.select(F.sha2(F.col("customer").cast("string"), 256).alias("_hash")).where(
                "_hash is not null").distinct().write.parquet(f"{self.root}/{erased[-1]}")
        fs.write_lines(self.spark, f"{target}/_erased", erased)
        fs.write_lines(self.spark, f"{target}/_merged", merged or [])
        parts = parts if parts is not None else self.parts(current) if current else 0
        fs.write_lines(self.spark, f"{target}/_parts", [str(parts)])
        self._write(df, target, load, "append")
        if current:
            # Most late loads are copied first, so that the store is closed only for the last ones.
            taken = self._take_over(target, set(before))
            fs.write_lines(self.spark, f"{current}/_CLOSED", [new_load_id("closed")])
            try:
                self._take_over(target, taken)
            except BaseException:
                self.reopen()
                raise
        fs.touch(self.spark, f"{target}/_COMPLETE")

    def _take_over(self, target: str, known: set[str]) -> set[str]:
        """Copy the loads of the current generation that are not ``known``; returns all known then."""
        late = set(self.loads()) - known
        for load in sorted(late):
            self._write(self.read_load(load), target, load, "overwrite")
        return known | late

    def remove_replaced(self) -> list[str]:
        """Remove replaced generations that this object wrote; returns the paths of all others."""
        current = self._current()
        old = {f"{self.root}/gen={g}" for g in self._generations(complete=False)} - {current}
        return _remove(self.spark, old, self._made)


class ModelStore:
    """Versioned similarity models with their serving tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m and fs.exists(self.spark, f"{self.root}/{name}/_COMPLETE"):
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self.versions())

    def current_path(self) -> str:
        vs = self.versions()
        if not vs:
            raise FileNotFoundError(f"no complete model at {self.root}")
        return f"{self.root}/version={vs[-1]}"

    def _read(self, name: str, schema: str, version: str | None) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{version or self.current_path()}/{name}")

    def read_model(self, version: str | None = None) -> DataFrame:
        """The model ``p1, p2, value`` of a version's path, by default the newest complete one."""
        return self._read("model", MODEL_SCHEMA, version)

    def read_serving(self, version: str | None = None) -> DataFrame:
        """The serving table: ``product, rank, item, value``."""
        return self._read("serving", SERVING_SCHEMA, version)

    def read_texts(self, version: str | None = None) -> DataFrame:
        """The rendered serving table: ``product, text``."""
        return self._read("texts", TEXTS_SCHEMA, version)

    def read_fallback(self, version: str | None = None) -> DataFrame:
        """The cold-start list: ``rank, item, value``."""
        return self._read("fallback", FALLBACK_SCHEMA, version)

    def has_counts(self) -> bool:
        """Whether the newest complete version keeps its counts."""
        return self.exists() and fs.exists(self.spark, f"{self.current_path()}/products")

    def read_counted_model(self, version: str | None = None) -> DataFrame:
        """The model with its counts: ``p1, p2, co, n1, n2, value``."""
        return self._read("model", COUNTED_SCHEMA, version)

    def read_products(self, version: str | None = None) -> DataFrame:
        """The distinct customers of each product: ``product, n``."""
        return self._read("products", PRODUCTS_SCHEMA, version)

    def trained_loads(self) -> list[str]:
        """The interaction loads that the newest complete model was trained on."""
        return fs.read_lines(self.spark, f"{self.current_path()}/_loads") if self.exists() else []

    def publish(self, model: DataFrame, k: int = 3, loads: list[str] | None = None,
                products: DataFrame | None = None) -> str:
        """Write ``model``, its top-``k`` serving table and fallback as the next version.

        The serving tables are computed from the written model, so the model's
        plan runs once. ``loads`` names what the model was trained on. With
        ``products`` (``product, n``), ``model`` has its counts too and both are
        kept for later updates. Returns the new version's path.
        """
        from covisit.operators.recommend import cold_start_fallback, top_k_table
        from covisit.operators.requests import rendered_recommendations

        existing = [int(m.group(1)) for m in
                    (_VERSION.match(n) for n in fs.list_dirs(self.spark, self.root)) if m]
        nxt = (max(existing) + 1) if existing else 0
        target = f"{self.root}/version={nxt}"
        self._made.add(target)
        kept = ["p1", "p2", "value"] if products is None else ["p1", "p2", "co", "n1", "n2", "value"]
        with fs.shuffles_removed(self.spark):
            model.select(*kept).write.mode("errorifexists").parquet(f"{target}/model")
            if products is not None:
                products.select("product", "n").write.mode("errorifexists").parquet(f"{target}/products")
            written = self.read_model(target)
            top_k_table(written, k).write.mode("errorifexists").parquet(f"{target}/serving")
            rendered_recommendations(self.read_serving(target)).write.mode("errorifexists").parquet(f"{target}/texts")
            cold_start_fallback(written, k).write.mode("errorifexists").parquet(f"{target}/fallback")
        fs.write_lines(self.spark, f"{target}/_loads", loads or [])
        fs.touch(self.spark, f"{target}/_COMPLETE")
        return target


    def read_served(self, version: str | None = None) -> DataFrame:
        """The serving table and the fallback list of one version: ``fallback, product, rank, item, value``."""
        version = version or self.current_path()
        lists = self.read_fallback(version).withColumns({"fallback": F.lit(True), "product": F.lit("")})
        return self.read_serving(version).withColumn("fallback", F.lit(False)).unionByName(lists).select(
            "fallback", "product", "rank", "item", "value")

    def remove_replaced(self, keep: int = 0) -> list[str]:
        """Remove replaced versions that this object wrote; returns the paths of all others.

        The current version and the last ``keep`` before it stay. Versions that failed to
        complete count as replaced once a later one is current.
        """
        oldest_kept = self.versions()[-1 - keep:][0]
        old = {f"{self.root}/{n}" for n in fs.list_dirs(self.spark, self.root)
               if (m := _VERSION.match(n)) and int(m.group(1)) < oldest_kept}
        return _remove(self.spark, old, self._made)


def _remove(spark: SparkSession, old: set[str], made: set[str]) -> list[str]:
    for path in old & made:
        fs.delete_own(spark, path)
    return sorted(old - made)


def new_load_id(prefix: str) -> str:
    """A unique load id such as ``backfill-3f2a...``."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
