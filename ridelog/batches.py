"""Apply calls and bulk loads to the store exactly once, however their files are staged.

A call is known by its `seq` together with its arguments, and is entered in a ledger by the commit
that applies it. A load is judged as a whole, so it is known by the content of all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from ridelog.model import Changes, Edit, Tables
from ridelog.operators.joins import union_by_name, union_with_label, filter_by_range
from ridelog.sources.scratch import materialize
from ridelog.sources.tables import read_table
from ridelog.store import Run, Store

_LEDGER = "applied_calls"
_CALL_KEY = ["seq", "arguments"]


@dataclass(frozen=True)
class Delivery:
    """One table of calls, divided into the `fresh` ones and those that `runs` have applied."""

    table: str
    fresh: DataFrame
    runs: tuple[Run, ...] = ()
    _applied: DataFrame | None = None

    @classmethod
    def of(cls, store: Store, table: str, calls: DataFrame) -> Delivery:
        """Look the calls up in the store's ledger, of which only their range of seqs is read."""
        if (
            _LEDGER not in store
            or (ledger := _filter_call_table(store.read(_LEDGER), table)).isEmpty()
        ):
            return cls(table, calls)
        named = calls.withColumn("arguments", _row_hash(calls))
        ledger = filter_by_range(ledger, calls, "seq")
        applied = materialize(
            ledger.join(named.select(_CALL_KEY).distinct(), _CALL_KEY, "left_semi")
        )
        runs = sorted(applied.select("version", "run").distinct().collect())
        if not runs:
            return cls(table, calls)
        fresh = materialize(
            named.join(applied, _CALL_KEY, "left_anti").select(calls.columns)
        )
        return cls(
            table, fresh, tuple(Run(store, run_id) for _, run_id in runs), applied
        )

    def saved(self, name: str) -> list[DataFrame]:
        """A result of each earlier run that has it, oldest first, cut down to these calls."""
        parts = []
        for run in self.runs:
            if run.has(name):
                rows = _filter_call_table(run.result(name), self.table)
                own = self._applied.filter(col("run") == run.run_id)
                parts.append(
                    rows.join(own, "seq", "left_semi")
                    if "seq" in rows.columns
                    else rows
                )
        return parts


@dataclass(frozen=True)
class Batch:
    """Calls that have all been applied, just now or by earlier runs."""

    store: Store
    _deliveries: dict[str, Delivery]
    _run: Run
    _is_new: bool

    def result(self, name: str = "outcomes", table: str | None = None) -> DataFrame:
        """A result for all calls of a table. Columns that another job did not save are null."""
        delivery = self._deliveries[table or next(iter(self._deliveries))]
        own = _filter_call_table(self._run.result(name), delivery.table)
        rows = union_by_name(
            [own if self._is_new else own.limit(0), *delivery.saved(name)]
        )
        return rows.select(
            [col(column.name).cast(column.dataType) for column in own.schema]
        )

    def versions(self) -> set[int]:
        """The versions of the store in which the calls were applied."""
        earlier = (
            run for delivery in self._deliveries.values() for run in delivery.runs
        )
        return {run.version for run in (self._run, *earlier)}


def apply_calls(
    store: Store, procedure: Callable[..., Changes], calls: Mapping[str, DataFrame]
) -> Batch:
    """Commit `procedure(tables, *calls)` for the calls that no batch job has applied before.

    A procedure over several tables says in a column `call_table` which one an outcome is from.
    """
    deliveries = {
        table: Delivery.of(store, table, rows) for table, rows in calls.items()
    }
    prefix = f"{procedure.__name__}-"
    version = store.version + 1
    run_id = f"{prefix}{version}"
    if store.version and all(each.fresh.isEmpty() for each in deliveries.values()):
        earlier = (run for each in deliveries.values() for run in each.runs)
        if own := next((run for run in earlier if run.run_id.startswith(prefix)), None):
            return Batch(store, deliveries, own, False)
        run_id = f"{prefix}idle"

    def decide(tables: Tables) -> Changes:
        changes = procedure(tables, *[each.fresh for each in deliveries.values()])
        named = {
            table: each.fresh.select("seq", _row_hash(each.fresh).alias("arguments"))
            for table, each in deliveries.items()
        }
        stamp = {"version": lit(version), "run": lit(run_id)}
        entries = Edit(add=union_with_label("call_table", named).withColumns(stamp))
        return replace(changes, edits={**changes.edits, _LEDGER: entries})

    return Batch(store, deliveries, store.run_once(run_id, decide), True)


def apply_batch(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    procedure: Callable[..., Changes],
    *inputs: str,
) -> Batch:
    """Apply tables of calls from `data_dir`. A new store starts from the four tables there."""
    calls = {table: read_table(spark, data_dir, table) for table in inputs}
    return apply_calls(Store(spark, store_dir, start_from=data_dir), procedure, calls)


def apply_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    procedure: Callable[..., Changes],
    staged: str | DataFrame,
    **options: object,
) -> Run:
    """Commit `procedure(tables, rows, **options)` for staged rows or an input table of that name.

    Loading the same rows again returns the results of the first run and changes nothing.
    """
    rows = read_table(spark, data_dir, staged) if isinstance(staged, str) else staged
    count, checksum = rows.agg(
        F.count("*"), F.sum(_row_hash(rows).cast("decimal(28)"))
    ).first()
    return Store(spark, store_dir, start_from=data_dir).run_once(
        f"{procedure.__name__}-{count}-{int(checksum or 0) % 2**64:016x}",
        lambda tables: procedure(tables, rows, **options),
    )


def _filter_call_table(rows: DataFrame, table: str) -> DataFrame:
    """The rows about one table of calls."""
    if "call_table" not in rows.columns:
        return rows
    return rows.filter(col("call_table") == table).drop("call_table")


def _row_hash(rows: DataFrame) -> Column:
    """The hash function skips nulls, so each value comes with a flag that says if it is one."""
    return xxhash64(*[part for name in rows.columns for part in (isnull(name), name)])
