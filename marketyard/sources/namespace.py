"""Register warehouse tables in the Spark catalog so that SQL can query them by name."""

from collections.abc import Iterable
from typing import TYPE_CHECKING

from pyspark.sql.types import StructType

from marketyard.model.tables import MONTH_COLUMN

if TYPE_CHECKING:
    from marketyard.sources.warehouse import Warehouse

_NAMESPACES = "namespaces"


def register_tables(
    warehouse: "Warehouse", names: Iterable[str], namespace: str, description: str
) -> None:
    """Create the namespace and an external table for each name, if missing. Later releases keep them in sync."""
    spark, names = warehouse.spark, list(names)
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) COMMENT :description LOCATION :path",
        {
            "name": namespace,
            "description": description,
            "path": warehouse.root / f"{namespace}.db",
        },
    )
    for name in names:
        if not spark.catalog.tableExists(qualified_name := f"{namespace}.{name}"):
            schema = _get_catalog_schema(warehouse, name)
            spark.catalog.createTable(
                qualified_name,
                _get_table_location(warehouse, name),
                "parquet",
                schema,
                recursiveFileLookup="true",
            )
    tables_by_namespace = warehouse.marks.get(_NAMESPACES, {})
    if not set(names) <= set(tables_by_namespace.get(namespace, [])):
        with warehouse.release() as release:
            release.marks[_NAMESPACES] = tables_by_namespace | {
                namespace: sorted({*names, *tables_by_namespace.get(namespace, [])})
            }
    update_catalog_tables(warehouse, names)


def update_catalog_tables(warehouse: "Warehouse", names: Iterable[str]) -> None:
    """Point any catalog entries for the named tables at their current files, and add any new columns."""
    spark = warehouse.spark
    for namespace, registered_names in warehouse.marks.get(_NAMESPACES, {}).items():
        for name in set(names) & set(registered_names):
            if spark.catalog.tableExists(qualified_name := f"{namespace}.{name}"):
                sql_args = {
                    "table": qualified_name,
                    "path": _get_table_location(warehouse, name),
                }
                spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", sql_args)
                if new_fields := _get_catalog_schema(
                    warehouse, name, besides=spark.table(qualified_name).columns
                ):
                    spark.sql(
                        f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({new_fields.toDDL()})",
                        {"table": qualified_name},
                    )


def _get_catalog_schema(
    warehouse: "Warehouse", name: str, besides: Iterable[str] = ()
) -> StructType:
    return StructType(
        [
            field
            for field in warehouse.schema(name)
            if field.name not in {MONTH_COLUMN, *besides}
        ]
    ).toNullable()


def _get_table_location(warehouse: "Warehouse", name: str) -> str:
    """Return the table's path. A catalog table has a single location, so multiple folders become a glob pattern."""
    folders = [folder.removeprefix(f"{name}/") for folder in warehouse.folders(name)]
    return (
        warehouse.root
        / f"{name}/{folders[0] if len(folders) == 1 else '{' + ','.join(folders) + '}'}"
    )
