"""Register a store's archive, metrics table and KPI view in the Spark catalog for SQL access."""

import re
from collections import defaultdict
from threading import RLock
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from shoptally.functions.sketches import STATE_LG_NOM_ENTRIES
from shoptally.operators.states import (
    ORDERS,
    USERS,
    get_sum_columns,
    get_total_column_name,
)
from shoptally.sources.table import FOLDER_COLUMNS, MonthlyTable, Part, Snapshot

if TYPE_CHECKING:
    from shoptally.sources.store import Store

ARCHIVE_NAME = "raw_events"
METRICS_NAME = "metrics_minutely"
KPI_VIEW_NAME = "metrics_aggregated_minutely"

_PATH_PROPERTY = "shoptally.path"
_SWITCH_LOCK = RLock()

# SQL equivalent of reports.kpis.channel_kpis, since the catalog can only store a view as SQL text.
_KPI_VIEW_SQL = """
WITH per_id AS (
    SELECT *, coalesce(id_position, 0) = 0 AS is_head
    FROM {metrics}
    LATERAL VIEW OUTER posexplode(
        arrays_zip(coalesce(unique_orders_state, array()), coalesce(unique_users_state, array()))
    ) AS id_position, listed_ids
),
per_type AS (
    SELECT time_window, dimension_channel, {state_sums}, {distinct_counts}
    FROM per_id
    GROUP BY time_window, event_source, event_type, dimension_channel
),
per_channel AS (
    SELECT time_window, dimension_channel, {channel_sums},
           max(unique_orders_count) AS unique_orders_count,
           max(unique_users_count) AS unique_users_count
    FROM per_type
    GROUP BY time_window, dimension_channel
)
SELECT *,
       if(total_gmv_sum > 0, total_refund_sum / total_gmv_sum, 0) AS gmv_refund_rate_ratio,
       if(total_events_count > 0, total_refunded_order_count / total_events_count, 0)
           AS order_refund_rate_ratio
FROM per_channel
ORDER BY time_window DESC, dimension_channel
"""

_DISTINCT_COUNT_SQL = """
theta_sketch_estimate(theta_union(
    theta_sketch_agg(concat('#', listed_ids.`{index}`), {lg}),
    theta_union_agg(if(is_head, {kind}_sketch, NULL), {lg}),
    {lg}
)) AS {kind}_count"""


class Catalog:
    """Manage the tables and views that expose ``store`` in the catalog database ``database``.

    The catalog cannot swap several partitions atomically. Each table is therefore registered as an
    external table ``<name>_parts``, whose partitions are never dropped, behind a view ``<name>``
    that selects the active ones. ALTER VIEW is a single statement, so queries always see a
    consistent snapshot.
    """

    def __init__(self, store: "Store", database: str):
        if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
            raise ValueError(f"{database!r} is not a plain database name")
        self.store = store
        self.database = database
        self._names = {store.archive: ARCHIVE_NAME, store.metrics: METRICS_NAME}
        self._shown: dict[MonthlyTable, Snapshot] = {}

    def setup(self) -> None:
        """Create missing catalog objects, preserving all data. Writers then keep them in sync."""
        self.store.create()
        self._shown.clear()
        location = _sql_literal(f"{self.store.root}/_database")
        self._sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}")
        for table in self._names:
            self._create_parts_table(table)
        self.store.record_catalog(self)
        for table in self._names:
            self.follow(table)

    def relation(self, name: str) -> DataFrame:
        return self.store.spark.table(self._name(name))

    def follow(self, table: MonthlyTable) -> None:
        """Sync a table's view to its latest snapshot, if registered in this session's catalog.

        The snapshot is rechecked after each update in case another process committed concurrently.
        """
        with _SWITCH_LOCK:
            if self._owns(table):
                while (snapshot := table.snapshot()) != self._shown.get(table):
                    self._switch(table, snapshot)
                    self._shown[table] = snapshot

    def _create_parts_table(self, table: MonthlyTable) -> None:
        columns = ", ".join(
            map(_column_ddl, [*table.snapshot().schema, *FOLDER_COLUMNS])
        )
        self._sql(
            f"CREATE TABLE IF NOT EXISTS {self._parts_name(table)} ({columns}) USING parquet"
            f" PARTITIONED BY ({', '.join(FOLDER_COLUMNS.names)}) LOCATION {_sql_literal(table.path)}"
            f" TBLPROPERTIES ('{_PATH_PROPERTY}' = {_sql_literal(table.path)})"
        )
        if not self._owns(table):
            raise ValueError(
                f"{self._parts_name(table)} exists and does not belong to this store"
            )

    def _owns(self, table: MonthlyTable) -> bool:
        name = self._parts_name(table)
        if not self.store.spark.catalog.tableExists(name):
            return False
        path_query = f"SHOW TBLPROPERTIES {name} ('{_PATH_PROPERTY}')"
        return table in self._shown or self._sql(path_query).first().value == table.path

    def _switch(self, table: MonthlyTable, snapshot: Snapshot) -> None:
        parts_table = self._parts_name(table)
        previous = self._shown.get(table)
        has_new_schema = not previous or previous.schema != snapshot.schema
        if has_new_schema:
            existing_columns = self.store.spark.table(parts_table).columns
            if new_columns := [
                column
                for column in snapshot.schema
                if column.name not in existing_columns
            ]:
                self._sql(
                    f"ALTER TABLE {parts_table} ADD COLUMNS ({', '.join(map(_column_ddl, new_columns))})"
                )
        if new_parts := snapshot.parts - (previous.parts if previous else frozenset()):
            self._sql(
                f"ALTER TABLE {parts_table} ADD IF NOT EXISTS {' '.join(map(_partition_spec, new_parts))}"
            )
        columns = ", ".join(
            f"`{name}`" for name in [*snapshot.schema.names, "event_month"]
        )
        self._set_view(
            self._names[table],
            f"SELECT {columns} FROM {parts_table} WHERE {_snapshot_predicate(snapshot)}",
        )
        if has_new_schema and table is self.store.metrics:
            self._set_view(KPI_VIEW_NAME, self._kpi_query())

    def _set_view(self, name: str, query: str) -> None:
        command = (
            "ALTER"
            if self.store.spark.catalog.tableExists(self._name(name))
            else "CREATE"
        )
        self._sql(f"{command} VIEW {self._name(name)} AS {query}")

    def _kpi_query(self) -> str:
        state_to_total = {
            name: get_total_column_name(name)
            for name in get_sum_columns(self.relation(METRICS_NAME))
        }
        count_exprs = [
            _DISTINCT_COUNT_SQL.format(index=index, kind=kind, lg=STATE_LG_NOM_ENTRIES)
            for index, kind in enumerate((ORDERS, USERS))
        ]
        return _KPI_VIEW_SQL.format(
            metrics=self._name(METRICS_NAME),
            state_sums=", ".join(
                f"sum(if(is_head, {s}, 0)) AS {t}" for s, t in state_to_total.items()
            ),
            distinct_counts=", ".join(count_exprs),
            channel_sums=", ".join(
                f"sum({total}) AS {total}" for total in state_to_total.values()
            ),
        )

    def _sql(self, statement: str) -> DataFrame:
        return self.store.spark.sql(statement)

    def _parts_name(self, table: MonthlyTable) -> str:
        return self._name(f"{self._names[table]}_parts")

    def _name(self, relation: str) -> str:
        return f"{self.database}.{relation}"


def _sql_literal(value: str | float) -> str:
    """Format a SQL literal. Braces are also escaped so Spark does not substitute ``${name}``."""
    if isinstance(value, str):
        return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
    return repr(value)


def _column_ddl(column: StructField) -> str:
    default = (
        f" DEFAULT {_sql_literal(column.metadata['default'])}"
        if column.metadata
        else ""
    )
    return f"`{column.name}` {column.dataType.simpleString()}{default}"


def _partition_spec(part: Part) -> str:
    return f"PARTITION (write_id = {_sql_literal(part.write_id)}, event_month = {part.month})"


def _snapshot_predicate(snapshot: Snapshot) -> str:
    write_ids_by_month = defaultdict(list)
    for part in sorted(snapshot.parts):
        write_ids_by_month[part.month].append(_sql_literal(part.write_id))
    predicates = [
        f"event_month = {m} AND write_id IN ({', '.join(ids)})"
        for m, ids in write_ids_by_month.items()
    ]
    return " OR ".join(predicates) or "false"
