"""Access to the landed source tables, their lookup tables and the site registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.files import Folder
from wardhouse.functions.text import licence_id
from wardhouse.operators.joins import Dimension
from wardhouse.operators.merge import union_all
from wardhouse.operators.sizing import broadcast_if_small
from wardhouse.sources.deliveries import (
    DELIVERIES_FOLDER,
    Delivery,
    read_deliveries,
    select_deliveries,
    list_deliveries,
)
from wardhouse.sources.schemas import SCHEMAS

# A persistent landing folder of deliveries, a plain folder with one `<table>.parquet` file or
# folder per table, or a mapping of table names to DataFrames.
Landing = str | Mapping[str, DataFrame]

# Broadcast threshold for lookup tables, by file size. Larger lookups are shuffled.
LOOKUP_BYTES = 32 * 1024 * 1024


def table_path(landing: str, name: str) -> str:
    return f"{landing}/{name}.parquet"


class Site(NamedTuple):
    """A clinic site: company `source_id` of `source_db`, stored under `warehouse_id`.

    Each load overwrites the site's rows if `clear_first` is set, and upserts them otherwise.
    """

    warehouse_id: int
    source_db: str
    source_id: int
    clear_first: bool = True


def build_site_registry(spark: SparkSession, sites: Sequence[Site]) -> DataFrame:
    """Build a `site_registry` DataFrame from the sites, without the site name column."""
    types = (pa.int64(), pa.string(), pa.int64(), pa.bool_())
    records = [site._asdict() for site in sites]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(zip(Site._fields, types)))
    )


@dataclass(frozen=True)
class Sources:
    """A view of the source tables, optionally filtered by run and by source database.

    The filters apply to every table that has the column, so they are pushed down to each scan. For
    a persistent landing folder, the view includes the deliveries that were complete when it was
    first read, plus incomplete deliveries from the `tolerated` sources.
    """

    spark: SparkSession
    landing: Landing
    run: int | None = None
    databases: tuple[str, ...] | None = None
    tolerated: tuple[str, ...] = ()
    _stand_ins: Mapping[str, DataFrame] = field(default_factory=dict, repr=False)
    # Caches shared by all views derived from this one, so a table's files are listed only once.
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _listed: dict[str, list[Delivery]] = field(default_factory=dict, repr=False)

    def at(self, run: int | None) -> Sources:
        """Return a view filtered to one extraction run."""
        return replace(self, run=run)

    def of(self, *databases: str) -> Sources:
        """Return a view filtered to the given source databases."""
        return replace(self, databases=databases)

    def with_table(self, name: str, df: DataFrame) -> Sources:
        """Return a view with one table overridden by `df`, which may be a streaming DataFrame."""
        return replace(self, _stand_ins={**self._stand_ins, name: df})

    def with_sites(self, sites: Sequence[Site]) -> Sources:
        """Return a view filtered to the sites' source databases, with `sites` as the registry."""
        filtered = self.of(*sorted({site.source_db for site in sites}))
        return filtered.with_table(
            "site_registry", build_site_registry(self.spark, sites)
        )

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema and apply this view's filters."""
        df = self._open(name)
        column_names = SCHEMAS[name].names
        if self.run is not None and "run_no" in column_names:
            df = df.filter(col("run_no") == self.run)
        if self.databases is not None and "source_db" in column_names:
            df = df.filter(col("source_db").isin(list(self.databases)))
        return df

    def _open(self, name: str) -> DataFrame:
        if name in self._stand_ins:
            return self._stand_ins[name]
        if isinstance(self.landing, Mapping):
            return self.landing[name]
        if self.deliveries():
            cache_key = f"{name} of {self.databases} in run {self.run}"
            if cache_key not in self._opened:
                self._opened[cache_key] = read_deliveries(
                    self.spark, self._holding(name), name
                )
            return self._opened[cache_key]
        if name not in self._opened:
            path = table_path(self.landing, name)
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return self._opened[name]

    def deliveries(self) -> list[Delivery]:
        """List all attempts in a persistent landing folder. Empty for other landing types."""
        if isinstance(self.landing, Mapping):
            return []
        if self.landing not in self._listed:
            self._listed.setdefault(
                self.landing, list_deliveries(self.spark, self.landing)
            )
        return self._listed[self.landing]

    def _holding(self, name: str) -> list[Delivery]:
        """Prune a table's deliveries by this view's filters, to avoid listing unneeded files."""
        selected = select_deliveries(
            self.spark, self.deliveries(), name, self.tolerated
        )
        column_names = SCHEMAS[name].names
        if self.run is not None and "run_no" in column_names:
            selected = [d for d in selected if d.run == self.run]
        if self.databases is not None and "source_db" in column_names:
            selected = [d for d in selected if d.source in self.databases]
        return selected

    def _lookup_table(self, name: str) -> DataFrame:
        """Return a table, with a broadcast hint if it is small enough."""
        if name in self._stand_ins:
            return broadcast_if_small(self.table(name), LOOKUP_BYTES)
        cache_key = f"{name} of {self.databases}"
        if cache_key not in self._opened:
            self._opened[cache_key] = broadcast_if_small(self.table(name), LOOKUP_BYTES)
        return self._opened[cache_key]

    def stream(self, name: str) -> DataFrame:
        """Read a source table as a file stream."""
        if isinstance(self.landing, Mapping):
            return self.landing[name]
        path = table_path(self.landing, name)
        if self.deliveries():
            # The checkpoint tracks files, not this glob, so it can include more folders on restart.
            folders = ",".join(d.name for d in self._holding(name)) or "none"
            path = f"{self.landing}/{DELIVERIES_FOLDER}/{{{folders}}}/{name}"
        elif not Folder(self.spark, path).exists():
            # A file stream needs a folder or a glob. Braces turn a single file name into a glob.
            path = f"{self.landing}/{{{name}.parquet}}"
        # By default Spark would skip a file that is a week older than the newest it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(path)

    def runs(self, *names: str) -> list[int]:
        """List the extraction runs found in any of the named tables, oldest first."""
        runs_df = union_all(
            self.table(name).select("run_no") for name in names
        ).distinct()
        return sorted(row.run_no for row in runs_df.collect())

    def sites(self) -> list[Site]:
        """Collect the registered sites. The registry is a config table with one row per clinic."""
        rows = self.table("site_registry").select(*Site._fields).collect()
        return sorted(Site(*row) for row in rows)

    def registered(self, name: str) -> DataFrame:
        """Read a table, dropping source databases with no site to avoid shuffling their rows."""
        if self.databases is not None:
            return self.table(name)
        return self.table(name).join(
            self._lookup_table("site_registry"), "source_db", "left_semi"
        )

    def lookup(
        self,
        name: str,
        key: str,
        label: str | None = None,
        parent: str | None = None,
        is_expense: str | None = None,
    ) -> Dimension:
        """Return one of the lookups in `cadastros` as a dimension joined on the fact column `key`.

        The other arguments are the output column names for its label, parent id and expense flag.
        """
        aliases = {
            "cd_item": key,
            "ds_item": label,
            "cd_pai": parent,
            "sn_despesa": is_expense,
        }
        exprs = (f"{column} AS {alias}" for column, alias in aliases.items() if alias)
        df = self._lookup_table("cadastros").filter(col("ds_tabela") == name)
        return Dimension(df.selectExpr("source_db", *exprs), ["source_db", key])

    def doctors(self, key: str, **columns: str) -> Dimension:
        """Return the doctors as a role-playing dimension joined on the fact column `key`.

        Each keyword names an output column. Its value is a column of `medicos` or `licence`.
        """
        df = self._lookup_table("medicos")
        if "licence" in columns.values():
            df = df.withColumn(
                "licence", licence_id(col("ds_crm_nr"), col("ds_crm_uf"))
            )
        exprs = (
            f"{column} AS {alias}"
            for alias, column in {key: "cd_medico", **columns}.items()
        )
        return Dimension(df.selectExpr("source_db", *exprs), ["source_db", key])

    def site_of_room(self) -> Dimension:
        """Map each room whose company exists and is a site to its warehouse id, as `cd_empresa`."""
        rooms = self.lookup("salas", "cd_sala", parent="source_id").rows
        companies = self.lookup("empresas", "source_id")
        room_sites = (
            self.table("site_registry")
            .join(companies.rows, companies.on)
            .join(rooms, companies.on)
            .select("source_db", "cd_sala", col("warehouse_id").alias("cd_empresa"))
        )
        return Dimension(
            broadcast_if_small(room_sites, LOOKUP_BYTES), ["source_db", "cd_sala"]
        )
