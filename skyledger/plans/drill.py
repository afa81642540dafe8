"""Fault injection for recovery tests: abort a job before selected writes to verify that the next run recovers."""

from collections.abc import Callable, Collection

from skyledger.sources.table import Table, TableSpec
from skyledger.sources.warehouse import Warehouse


class _WriteBlockedError(Exception):
    """Raised when a job attempts to write to a blocked table."""


class _BlockedTable(Table):
    def begin_write(self) -> None:
        raise _WriteBlockedError(self.spec.name)


class _FaultInjectingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, blocked_tables: Collection[TableSpec]):
        super().__init__(warehouse.spark, warehouse.root, warehouse.landing_root)
        self._blocked = blocked_tables

    def __getitem__(self, spec: TableSpec) -> Table:
        return (
            _BlockedTable(self.spark, self.root, spec)
            if spec in self._blocked
            else super().__getitem__(spec)
        )


def run_until_blocked_write(
    warehouse: Warehouse,
    blocked_tables: Collection[TableSpec],
    job: Callable[[Warehouse], object],
) -> bool:
    """Run ``job`` until it attempts to write to one of ``blocked_tables``, and return whether it was aborted.

    Only the files and tables written before the abort persist.
    """
    try:
        job(_FaultInjectingWarehouse(warehouse, blocked_tables))
    except _WriteBlockedError:
        return True
    return False
