"""ledgerloom: a Spark-native analytics warehouse for multi-company ERP data.

Raw extracts of several same-shaped ERP databases (chart of accounts, journal
entries and lines, sales orders, stock moves, partners, products, companies)
are consolidated, reduced to the latest version of every record, staged,
and turned into finance, sales and inventory marts, reconciliations, data
quality checks and reports.  Every step is a DataFrame transformation, so
Catalyst plans the whole job and the work scales with the cluster.
"""

from ledgerloom.config import WarehouseConfig

__all__ = ["WarehouseConfig"]
