"""Reclaim storage from superseded builds and batches."""

from plantlake.models.star import LAYERS
from plantlake.plans.gold import get_model_table, register_catalog_views
from plantlake.sources.folders import Folder
from plantlake.sources.warehouse import Warehouse


def expire_unreferenced_folders(warehouse: Warehouse) -> list[Folder]:
    """Find folders that no table references, and delete those written by this process.

    Folders from earlier processes are never deleted here. They are returned for cleanup with the
    storage system's own tools. Current data is untouched, so an interruption leaves every table
    readable; only a query that started before its folders were replaced can fail.
    """
    register_catalog_views(warehouse)
    auxiliary_paths = warehouse.root.glob("{live,quality,reports}/*")
    tables = [
        warehouse.ledger,
        *warehouse.row_tables().values(),
        *(get_model_table(warehouse, model) for model in LAYERS),
        *(warehouse.table(*path.split("/")) for path in auxiliary_paths),
    ]
    unreferenced = [folder for table in tables for folder in table.replaced_folders()]
    return [folder for folder in unreferenced if not folder.remove_if_own()]
