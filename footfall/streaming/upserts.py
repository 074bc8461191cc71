"""A merge-on-read upsert table whose per-batch cost scales with batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.skew import prefilter_by_keys
from footfall.sources.tables import Table
from footfall.streaming.sinks import Batch

# Session config key for the number of batches between compaction checks.
COMPACTION_INTERVAL_KEY = "spark.footfall.foldEvery"
DEFAULT_COMPACTION_INTERVAL = 100


class UpsertTable:
    """Each batch appends to the changelog ``<name>_changes``; the view ``<name>`` exposes the latest row per key.

    Changes are ordered by batch ID, unless ``version`` names the ordering columns. In that case tombstones
    are retained indefinitely, so that an older, late-arriving change cannot restore a deleted row.

    The changelog is compacted once half of its rows are superseded, so each change is rewritten about once
    on average, regardless of table size. Compacted data is sorted by ``sort_by`` to enable data skipping.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        sort_by: str | None = None,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.columns = schema.names
        self.version = version
        self.sort_by = sort_by or keys[0]
        newest_first = ", ".join(f"`{name}` DESC" for name in version or ["batch_id"])
        self._age = f"row_number() OVER (PARTITION BY {_quote_columns(keys)} ORDER BY {newest_first}) AS _age"
        self._own_folders = []
        [self.changes] = table.declare_view(
            f"SELECT {_quote_columns(self.columns)} FROM (SELECT *, {self._age} FROM {{changes}}) "
            "WHERE _age = 1 AND NOT deleted",
            changes=f"{schema.toNullable().toDDL()}, deleted BOOLEAN, batch_id BIGINT",
        )

    def current(
        self, predicate: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``predicate`` prunes the scan; if it matches a change, it must also match all later changes to that key.
        ``among`` prefilters by the values of some key columns; a few other keys may still be shuffled and returned.
        """
        changes = (
            self.changes.read()
            if predicate is None
            else self.changes.read().where(predicate)
        )
        latest = self._last(
            changes if among is None else prefilter_by_keys(changes, among)
        )
        return latest.where(~F.col("deleted")).select(*self.columns)

    def apply(self, batch: Batch, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``deleted`` is true delete their key instead."""
        if (
            batch.id
            and batch.id
            % int(
                self.changes.spark.conf.get(
                    COMPACTION_INTERVAL_KEY, str(DEFAULT_COMPACTION_INTERVAL)
                )
            )
            == 0
        ):
            self._fold()
        deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        batch_id = F.lit(batch.id).cast("bigint")
        batch.append(
            self.changes,
            df.select(
                *self.columns, deleted.alias("deleted"), batch_id.alias("batch_id")
            ),
        )

    def synchronise(self, batch: Batch, snapshot: DataFrame) -> None:
        """Update the table to match ``snapshot``, writing only the differences."""
        values = F.struct(*[name for name in self.columns if name not in self.keys])
        old = self.current().select(*self.keys, values.alias("old"))
        new = snapshot.select(*self.keys, values.alias("new"))
        diff = old.join(new, self.keys, "full").where(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        self.apply(
            batch,
            diff.select(*self.keys, "new.*", F.col("new").isNull().alias("deleted")),
        )

    def _last(self, changes: DataFrame) -> DataFrame:
        return changes.selectExpr("*", self._age).where("_age = 1").drop("_age")

    def _fold(self) -> None:
        changes = self.changes.read()
        row_count, key_count = changes.agg(
            F.count("*"), F.approx_count_distinct(F.xxhash64(*self.keys))
        ).first()
        if row_count < 2 * key_count or not row_count:
            return
        latest = (
            self._last(changes)
            if self.version
            else self._last(changes).where(~F.col("deleted"))
        )
        self._own_folders.append(self.changes.replace(latest.orderBy(self.sort_by)))
        # Retain the previous table version for queries that are still reading it.
        if len(self._own_folders) > 2:
            self._own_folders.pop(0).discard()


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
