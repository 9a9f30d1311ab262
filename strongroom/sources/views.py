"""Spark SQL views over warehouse tables, for queries like ``SELECT * FROM dv.hub_species``."""

from dataclasses import replace

from strongroom.functions.values import quoted
from strongroom.sources.keyed import DELETED, REVISION
from strongroom.sources.warehouse import Table, Warehouse


def register_views(warehouse: Warehouse, *layers: str) -> Warehouse:
    """Register a view for each table in ``layers`` and return a warehouse that keeps them current.

    Each layer becomes a catalog schema. Publishing through the returned warehouse recreates the
    affected view, so readers of that catalog never need to refresh it.
    """

    def refresh_view(table: Table) -> None:
        warehouse.on_publish(table)
        if table.layer in layers:
            view_name = f"{quoted(table.layer)}.{quoted(table.name)}"
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS {_current_rows_sql(table)}"
            )

    for layer in layers:
        warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(layer)}")
        for table_name in warehouse.table_names(layer):
            refresh_view(warehouse.table(layer, table_name))
    return replace(warehouse, on_publish=refresh_view)


def _current_rows_sql(table: Table) -> str:
    query = ""
    for is_delete, paths in table.parts():
        folder_names = ",".join(path.rpartition("/")[2] for path in paths)
        relation = (
            f"parquet.{quoted(paths[0].rpartition('/')[0] + '/{' + folder_names + '}')}"
        )
        if is_delete:
            keys = map(quoted, table.spark.read.parquet(*paths).columns)
            join_condition = " AND ".join(f"kept.{key} = gone.{key}" for key in keys)
            query = f"SELECT * FROM ({query}) kept ANTI JOIN {relation} gone ON {join_condition}"
        else:
            query += f"{' UNION ALL ' if query else ''}SELECT * FROM {relation}"
    schema = table.read().schema
    if REVISION not in schema.names:
        return query
    keys = ", ".join(map(quoted, schema[REVISION].metadata["keys"]))
    return f"""
        SELECT * EXCEPT ({REVISION}, {DELETED}, _age)
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {REVISION} DESC) AS _age
              FROM ({query}))
        WHERE _age = 1 AND NOT {DELETED}"""
