"""Writers: the dated CSV lake, operational/warehouse tables and the ledger."""

from lakeform.sinks.lake import write_lake
from lakeform.sinks.tables import JdbcTarget, PathTarget, TableTarget, materialize
from lakeform.sinks.ledger import Ledger

__all__ = ["JdbcTarget", "Ledger", "PathTarget", "TableTarget", "materialize", "write_lake"]
