"""Versioned parquet warehouse tables with publish-after-write.

Parquet folders cannot be updated in place, so every load writes its rows into a fresh folder and only
then publishes them: it adds a catalogue, a small file that names the version of every table. Readers
follow the newest catalogue, so a load that fails half-way leaves all tables as they were, and a folder
is never overwritten while a plan reads it. A catalogue appears whole or not at all, under a number that
only one load can take. A load that finds its table changed since it began fails and says so.

A draft is a catalogue of its own that starts from the published one. Loads into a draft are seen only
there, until the whole draft is published in one step; a run that was stopped finds its draft again.

Layout below the warehouse root::

    _catalogue/<number>.json                   published catalogues; a draft has them in _drafts/<name>/
    <table>/v/<run id>-<attempt>/              parquet data that one load wrote
        resolved=true/month=<yyyymm>/          fact rows that found every required key, by month
        resolved=false/month=<yyyymm>/         fact rows rejected for a missing key
        current=true/, current=false/          current and closed versions of dimension members

Closed versions never change again. A load may add those that it closes and leave earlier files alone, so
a version of a dimension names one folder of current rows and any number of closed ones. In the same way
rows can be added to a fact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from lumbung.schemas import DIMENSIONS, FACT_DATES, WAREHOUSE_SCHEMAS
from lumbung.sources import files

RESOLVED = "resolved"
MONTH = "month"
CURRENT = "current"
#: Tables are written once and read often, so they are packed well.
COMPRESSION = "zstd"
#: Folders of closed versions that a dimension may have; a load that finds more joins them into one.
CLOSED_FOLDERS = 64


@dataclass(frozen=True)
class Version:
    """What one load made of a table; folders are relative to the warehouse root."""

    table: str
    run_id: str
    rows: int
    max_key: int | None
    rejected: int | None  # None for tables without a reject split
    folder: str
    closed: tuple[str, ...] = ()  # folders of rows that never change again, in those of earlier loads too
    closed_rows: int = 0
    until: str | None = None  # last day whose change extract is in (ISO date)

    @property
    def paths(self) -> list[str]:
        if self.rejected is not None:
            return [f"{self.folder}/{RESOLVED}=true", *self.closed]
        if self.table in DIMENSIONS:
            return [f"{self.folder}/{CURRENT}=true", *self.closed]
        return [self.folder]


@dataclass(frozen=True)
class Entry:
    """A table in a catalogue: its published version and its newest load.

    They differ if all rows of the newest load were rejected and the table stayed as it was.
    """

    head: Version | None = None
    last: Version | None = None


class Warehouse:
    """The set of published tables below one root folder, or a draft of it."""

    def __init__(self, spark: SparkSession, root: str, draft: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_drafts/{draft}" if draft else f"{self.root}/_catalogue"

    def _read_catalogue(self, number: int) -> dict[str, Entry]:
        def version(v: dict | None) -> Version | None:
            return Version(**{**v, "closed": tuple(v["closed"])}) if v else None

        stored = json.loads(files.read_text(self.spark, f"{self.log}/{number:08d}.json"))
        return {t: Entry(version(e["head"]), version(e["last"])) for t, e in stored.items()}

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.log)
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))

    def _catalogue(self) -> tuple[int, dict[str, Entry]]:
        """The newest catalogue and its number; number 0 and no tables if there is none."""
        numbers = self._numbers()
        return (numbers[-1], self._read_catalogue(numbers[-1])) if numbers else (0, {})

    def _add_catalogue(self, change: Callable[[dict[str, Entry]], dict[str, Entry] | None]) -> None:
        """Publish the newest catalogue with the entries that ``change`` makes of it, unless that is None.

        If another load takes the next number first, ``change`` is asked again with what that load left.
        """
        while True:
            number, tables = self._catalogue()
            changed = change(tables)
            if changed is None:
                return
            text = json.dumps({t: asdict(e) for t, e in {**tables, **changed}.items()})
            if files.create_whole(self.spark, f"{self.log}/{number + 1:08d}.json", text):
                return

    def draft(self, name: str) -> Warehouse:
        """The draft of that name, begun from the published tables unless it was begun before."""
        draft = Warehouse(self.spark, self.root, name)
        if not draft._numbers():
            draft._add_catalogue(lambda _: self._catalogue()[1])
        return draft

    def publish_draft(self, draft: Warehouse) -> list[str]:
        """Publish every table that was loaded into ``draft``, all in one step; returns their names.

        Fails if one of them was published otherwise since the draft began. Nothing happens if the draft
        was published before.
        """
        began, made = draft._read_catalogue(draft._numbers()[0]), draft._catalogue()[1]
        loaded: dict[str, Entry] = {}

        def change(tables: dict[str, Entry]) -> dict[str, Entry] | None:
            loaded.clear()
            loaded.update({t: e for t, e in made.items() if e != began.get(t) and e != tables.get(t)})
            for table in loaded:
                if tables.get(table) != began.get(table):
                    raise RuntimeError(f"another load of {table} was published since the draft began")
            return loaded or None

        self._add_catalogue(change)
        return sorted(loaded)

    def _entry(self, table: str) -> Entry:
        return self._catalogue()[1].get(table, Entry())

    def head(self, table: str) -> Version | None:
        """The published version of ``table``, or None if it was never published."""
        return self._entry(table).head

    def last_load(self, table: str) -> Version | None:
        """The newest load of ``table``, even if all its rows were rejected and the table stayed."""
        return self._entry(table).last

    def superseded(self, table: str, keep: int = 1) -> list[str]:
        """Folders that none of the newest ``keep`` versions needs, for the storage's clean-up to remove
        once no running query reads them."""
        versions = [self._read_catalogue(n).get(table, Entry()).head for n in self._numbers()]
        versions = list(dict.fromkeys(v for v in versions if v))
        needed = {p for v in versions[-keep:] for p in v.paths}
        return [f"{self.root}/{p}" for p in dict.fromkeys(p for v in versions for p in v.paths) if p not in needed]

    def exists(self, table: str) -> bool:
        return self.head(table) is not None

    def month_folders(self, table: str) -> dict[int, list[str]]:
        """The folders that hold each month's rows of a fact; they change whenever its rows do."""
        head, found = self.head(table), {}
        for path in sorted(head.paths) if head else []:
            for name in files.list_names(self.spark, f"{self.root}/{path}"):
                if name.startswith(f"{MONTH}="):
                    # Rows without a date lie in a folder that is not named for a number.
                    month = name.removeprefix(f"{MONTH}=")
                    if month.isdecimal():
                        found.setdefault(int(month), []).append(path)
        return found

    def _read_paths(
        self, table: str, paths: list[str], since: date | None = None, months: list[int] | None = None
    ) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS.get(table)
        paths = [p for p in (f"{self.root}/{p}" for p in paths) if files.exists(self.spark, p)]
        if not paths:
            if schema is None:
                raise ValueError(f"{table} has no published rows and no declared schema")
            return self.spark.createDataFrame([], schema)
        if schema is None:
            return self.spark.read.parquet(*paths)
        if table not in FACT_DATES:
            return self.spark.read.schema(schema).parquet(*paths)
        by_month = self.spark.read.schema(StructType([*schema.fields]).add(MONTH, IntegerType()))
        # Each load has month folders of its own.
        rows = reduce(DataFrame.unionByName, map(by_month.parquet, paths))
        if since:
            day = since.year * 10000 + since.month * 100 + since.day
            rows = rows.where((F.col(MONTH) >= day // 100) & (F.col(FACT_DATES[table]) >= day))
        if months is not None:
            rows = rows.where(F.col(MONTH).isin(months))
        return rows.select(*schema.fieldNames())

    def read(self, table: str, since: date | None = None, months: list[int] | None = None) -> DataFrame:
        """The published rows of ``table``; an empty frame with its schema if never published.

        ``since`` leaves out fact rows of earlier days, and ``months`` (as yyyymm) those of other months; what
        is left out is not read.
        """
        head = self.head(table)
        return self._read_paths(table, head.paths if head else [], since, months)

    def read_current(self, table: str) -> DataFrame:
        """The current versions of a dimension's members; files of closed ones are not opened."""
        head = self.head(table)
        return self._read_paths(table, head.paths[:1] if head else [])

    def read_rejected(self, table: str) -> DataFrame:
        """Rows of the last fact load that were rejected for a missing required key."""
        load = self.last_load(table)
        return self._read_paths(table, [f"{load.folder}/{RESOLVED}=false"] if load and load.rejected else [])

    def rejected_as_written(self, table: str) -> DataFrame | None:
        """Those rows with all columns that the load wrote; None if it rejected nothing."""
        load = self.last_load(table)
        return self.spark.read.parquet(f"{self.root}/{load.folder}/{RESOLVED}=false") if load and load.rejected else None

    def add_rows(self, table: str, df: DataFrame, run_id: str, *, key: str) -> Version | None:
        """Publish further rows of a fact; those it has stay in their files, and its last load in the books."""
        before = self._entry(table)
        folder = f"{table}/v/{run_id}-{uuid.uuid4().hex[:8]}"
        month = F.floor(F.col(FACT_DATES[table]) / 100).cast("int")
        df.withColumn(RESOLVED, F.lit(True)).withColumn(MONTH, month).write.partitionBy(RESOLVED, MONTH).parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        rows, max_key = self._written_stats(f"{self.root}/{folder}", key, RESOLVED)
        if not rows:
            files.delete_own(self.spark, f"{self.root}/{folder}")
            return before.head
        held = before.head or Version(table, run_id, 0, None, 0, folder)
        paths = held.paths if before.head else []
        added = replace(held, rows=held.rows + rows["true"], max_key=max(max_key, held.max_key or 0), folder=folder, closed=tuple(paths))
        self._publish_entry(table, before, Entry(added, before.last))
        return added

    def _publish_entry(self, table: str, before: Entry, after: Entry) -> None:
        """Publish what a load made of a table that it found as ``before``."""

        def change(tables: dict[str, Entry]) -> dict[str, Entry]:
            if tables.get(table, Entry()) != before:
                files.delete_own(self.spark, f"{self.root}/{(after.last if after.last != before.last else after.head).folder}")
                raise RuntimeError(f"another load of {table} was published while this one ran")
            return {table: after}

        self._add_catalogue(change)

    def max_key(self, table: str) -> int:
        head = self.head(table)
        return head.max_key if head and head.max_key is not None else 0

    def _written_stats(self, folder: str, key: str | None, split: str | None) -> tuple[dict[str, int], int | None]:
        """Rows by value of the column ``split`` and the largest key of a written folder, read back from
        its files (counts come from parquet footers; only the key column is scanned)."""
        if all(n.startswith("_") for n in files.list_names(self.spark, folder)):
            return {}, None  # partitioned writes of no rows leave no files
        rows, largest = F.count(F.lit(1)).alias("rows"), F.max(key) if key else F.lit(None).cast("long")
        written = self.spark.read.parquet(folder).groupBy(*[split] if split else []).agg(rows, largest.alias("max_key"))
        # Partition values may come back as booleans or strings, depending on type inference.
        found = {str(r[split]).lower() if split else "true": r for r in written.collect()}
        keys = [r["max_key"] for r in found.values() if r["max_key"] is not None]
        return {k: r["rows"] for k, r in found.items()}, max(keys, default=None)

    def publish(
        self,
        table: str,
        df: DataFrame,
        run_id: str,
        *,
        key: str | None = None,
        split_resolved: bool = False,
        keep_previous_if_empty: bool = False,
        keep_closed: bool = False,
        until: date | None = None,
        by_month: bool = False,
    ) -> Version | None:
        """Write ``df`` as the next version of ``table`` and publish it.

        With ``split_resolved`` the frame must carry a boolean ``resolved`` column: resolved rows
        become the table, the others are kept beside it as the rejected rows of this load.
        With ``keep_previous_if_empty`` a load without (resolved) rows leaves the previous version in
        place. With ``keep_closed`` the closed versions that a dimension has stay in their files, and ``df``
        holds only its current rows and those closed since. ``until`` notes the last day whose change extract
        the rows include. ``by_month`` tells that the rows of a fact come with each month's together, so that
        they need no shuffle here. Returns the published version, or None if there
        is none. Of loads that overlap, the first to finish is published and the others fail, since they did
        not see its rows.
        """
        before = self._entry(table)
        head = before.head
        folder = f"{table}/v/{run_id}-{uuid.uuid4().hex[:8]}"
        split = RESOLVED if split_resolved else CURRENT if table in DIMENSIONS else None
        closed, closed_rows = (head.closed, head.closed_rows) if head and keep_closed else ((), 0)
        if len(closed) >= CLOSED_FOLDERS:
            df = df.unionByName(self._read_paths(table, list(closed)))
            closed, closed_rows = (), 0
        parts = [split] if split else []
        if split == CURRENT:
            df = df.withColumn(CURRENT, F.col("is_current"))
        if table in FACT_DATES:
            day = FACT_DATES[table]
            df = df.withColumn(MONTH, F.floor(F.col(day) / 100).cast("int"))
            parts.append(MONTH)
            if not by_month:
                # Rows of a month come together, in as many tasks as their size asks for: few, full files.
                df = df.hint("rebalance", *[F.col(c) for c in parts])
            df = df.sortWithinPartitions(*parts, day)
        df.write.partitionBy(*parts).parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        rows, max_key = self._written_stats(f"{self.root}/{folder}", key, split)
        kept, others = rows.get("true", 0), rows.get("false", 0)
        rejected = others if split_resolved else None
        if split == CURRENT and others:
            closed, closed_rows = (*closed, f"{folder}/{CURRENT}=false"), closed_rows + others
        keeps_previous = keep_previous_if_empty and kept == 0
        if keeps_previous and not rejected:
            files.delete_own(self.spark, f"{self.root}/{folder}")
            return None
        keys = [k for k in (max_key, head.max_key if head else None) if k is not None]
        largest = max(keys) if key and keys else None
        day = until.isoformat() if until else None
        load = Version(table, run_id, kept + closed_rows, largest, rejected, folder, closed, closed_rows, day)
        after = Entry(head if keeps_previous else load, load)
        self._publish_entry(table, before, after)
        return None if keeps_previous else load
