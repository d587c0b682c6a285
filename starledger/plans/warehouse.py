"""The ERP warehouse composed from the operators: raw tables in, lazy models out.

``Warehouse`` reads the raw extracts of one folder and exposes every staging view,
dimension and fact as a lazy DataFrame. Nothing runs until a query or a write asks for
rows, so Catalyst sees one plan per mart and prunes columns and pushes filters into the
Parquet scans of the extracts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import dimensions as D
from starledger.operators import facts as FCT
from starledger.operators import staging as S
from starledger.settings import DEFAULT_SETTINGS, Settings
from starledger.sources.extracts import read_extract, read_labels

DIMENSIONS = (
    "dim_company", "dim_item", "dim_warehouse", "dim_cost_component",
    "dim_service_module", "dim_date",
)
FACTS = ("fct_inventory_cost", "fct_labour_hours", "fct_lead_time", "fct_labour_variance")
MODELS = DIMENSIONS + FACTS


class Warehouse:
    """Raw tables of one extract folder and the models derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        tables: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._tables = dict(tables or {})

    def raw(self, name: str) -> DataFrame:
        """A raw extract by name, read (and schema-checked) on first use."""
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(f"no table {name!r} and no folder to read it from")
            self._tables[name] = read_extract(self.spark, self.folder, name)
        return self._tables[name]

    @cached_property
    def labels(self) -> DataFrame:
        if "defect_labels" in self._tables:
            return self._tables["defect_labels"]
        return read_labels(self.spark, self.folder)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use_table(self, name: str, df: DataFrame) -> None:
        """Serve model ``name`` from a written table instead of recomputing it from the extracts."""
        self.__dict__[name] = df

    # staging
    @cached_property
    def stg_companies(self) -> DataFrame:
        return S.stg_companies(self.raw("company_entity"))

    @cached_property
    def stg_items(self) -> DataFrame:
        return S.stg_items(self.raw("item_master"))

    @cached_property
    def stg_warehouses(self) -> DataFrame:
        return S.stg_warehouses(self.raw("warehouse_master"))

    @cached_property
    def stg_cost_components(self) -> DataFrame:
        return S.stg_cost_components(self.raw("cost_component_master"))

    @cached_property
    def stg_work_centres(self) -> DataFrame:
        return S.stg_work_centres(self.raw("work_centre_master"))

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return S.stg_inventory(
            self.raw("inventory_cost_txn"), self.raw("company_entity"), self.settings
        )

    @cached_property
    def stg_time_modern(self) -> DataFrame:
        return S.stg_time_modern(
            self.raw("time_entries_modern"), self.raw("company_entity"), self.settings
        )

    @cached_property
    def stg_time_legacy(self) -> DataFrame:
        return S.stg_time_legacy(self.raw("time_entries_legacy"))

    @cached_property
    def stg_work_orders(self) -> DataFrame:
        return S.stg_work_orders(
            self.raw("work_orders"), self.raw("company_entity"), self.settings
        )

    @cached_property
    def stg_operations(self) -> DataFrame:
        return S.stg_operations(self.raw("production_operations"), self.settings)

    @cached_property
    def labour_union(self) -> DataFrame:
        return FCT.conform_union(self.stg_time_modern, self.stg_time_legacy)

    # dimensions
    @cached_property
    def dim_company(self) -> DataFrame:
        return D.dim_company(self.stg_companies, self.settings)

    @cached_property
    def dim_item(self) -> DataFrame:
        return D.dim_item(self.stg_items, self.settings)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return D.dim_warehouse(self.stg_warehouses, self.settings)

    @cached_property
    def dim_cost_component(self) -> DataFrame:
        return D.dim_cost_component(self.stg_cost_components, self.settings)

    @cached_property
    def dim_service_module(self) -> DataFrame:
        return D.dim_service_module(self.spark, self.settings)

    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark, self.settings)

    # facts
    @cached_property
    def fct_inventory_cost(self) -> DataFrame:
        return FCT.fct_inventory_cost(
            self.stg_inventory, self.dim_item, self.dim_warehouse, self.dim_cost_component,
            self.settings,
        )

    @cached_property
    def fct_labour_hours(self) -> DataFrame:
        return FCT.fct_labour_hours(self.labour_union, self.dim_service_module, self.settings)

    @cached_property
    def fct_lead_time(self) -> DataFrame:
        return FCT.fct_lead_time(self.stg_work_orders, self.dim_service_module, self.settings)

    @cached_property
    def fct_labour_variance(self) -> DataFrame:
        return FCT.fct_labour_variance(self.stg_operations, self.fct_labour_hours, self.settings)
