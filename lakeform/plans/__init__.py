"""Column contracts: declarative specs that compile to one Spark ``select``."""

from lakeform.plans.contract import Contract, Dialect, Field, conform, contract_schema
from lakeform.plans.catalog import CONTRACTS, contract_for

__all__ = ["CONTRACTS", "Contract", "Dialect", "Field", "conform", "contract_for", "contract_schema"]
