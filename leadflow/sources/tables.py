"""The five funnel tables: declared schemas, loaders and validation.

Tables are plain batch DataFrames with flat schemas. No key is declared on any
table and duplicates and NULLs are expected, so nothing here deduplicates.
Loading is lazy: only the Parquet footers are read until an action runs, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEADS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("current_city", T.StringType()),
    T.StructField("current_education", T.StringType()),
    T.StructField("parent_occupation", T.StringType()),
    T.StructField("lead_gen_source", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("lead_id", T.LongType()),
    T.StructField("jnr_sm_id", T.StringType()),
    T.StructField("lead_stage", T.StringType()),
    T.StructField("call_status", T.StringType()),
    T.StructField("call_reason", T.StringType()),
    T.StructField("call_done_date", T.DateType()),
    T.StructField("logged_at", T.TimestampType()),
])

DEMOS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.LongType()),
    T.StructField("demo_watched_date", T.DateType()),
    T.StructField("language", T.StringType()),
    T.StructField("watched_percentage", T.IntegerType()),
])

OBJECTIONS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.LongType()),
    T.StructField("reasons_for_not_interested_in_demo", T.StringType()),
    T.StructField("reasons_for_not_interested_to_consider", T.StringType()),
    T.StructField("reasons_for_not_interested_to_convert", T.StringType()),
])

ASSIGNMENTS_SCHEMA = T.StructType([
    T.StructField("snr_sm_id", T.StringType()),
    T.StructField("jnr_sm_id", T.StringType()),
    T.StructField("cycle", T.IntegerType()),
    T.StructField("lead_id", T.LongType()),
    T.StructField("assigned_date", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "leads": LEADS_SCHEMA,
    "calls": CALLS_SCHEMA,
    "demos": DEMOS_SCHEMA,
    "objections": OBJECTIONS_SCHEMA,
    "assignments": ASSIGNMENTS_SCHEMA,
}

TABLE_NAMES = tuple(SCHEMAS)

# Columns each report relies on. Reports accept extra columns and leave them alone.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "leads": ("lead_id", "age", "current_city", "lead_gen_source"),
    "calls": ("lead_id", "jnr_sm_id", "call_done_date", "lead_stage", "call_status", "call_reason"),
    "demos": ("lead_id", "language", "watched_percentage"),
    "objections": (
        "reasons_for_not_interested_in_demo",
        "reasons_for_not_interested_to_consider",
        "reasons_for_not_interested_to_convert",
    ),
    "assignments": ("snr_sm_id", "jnr_sm_id", "cycle", "lead_id"),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in a type that cannot be read as declared."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    a, d = type(actual), type(declared)
    if a in _INTEGRAL_WIDTH and d in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[a] <= _INTEGRAL_WIDTH[d]
    if d is T.DoubleType and a in (T.FloatType, *_INTEGRAL_WIDTH):
        return True
    if {a, d} == {T.TimestampType, T.TimestampNTZType}:
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    Raises :class:`SchemaMismatch` when a column is missing, or has a type that
    cannot be widened losslessly to the declared one. The check reads only the
    schema, so it fails the job before any data is processed.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name!r}")
        elif not _readable_as(present[field.name], field.dataType):
            problems.append(
                f"column {field.name!r} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select([
        df[f.name] if present[f.name] == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def require_columns(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Check that ``df`` has the columns the reports use; return it unchanged."""
    wanted = columns if columns is not None else REQUIRED_COLUMNS[table]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    return df


@dataclass(frozen=True)
class FunnelTables:
    """The five funnel tables as DataFrames.

    Any table may be ``None`` when a caller only needs the reports that do not
    read it; a report that needs a missing table raises ``ValueError``.
    """

    leads: DataFrame | None = None
    calls: DataFrame | None = None
    demos: DataFrame | None = None
    objections: DataFrame | None = None
    assignments: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"table {name!r} is not loaded")
        return df

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self) if getattr(self, f.name) is not None]


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table under a folder that holds ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one funnel table from ``tables_dir/<name>.parquet`` and check its columns."""
    return require_columns(spark.read.parquet(table_path(tables_dir, name)), name)


def read_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = TABLE_NAMES) -> FunnelTables:
    """Bind the named funnel tables stored as Parquet under one folder."""
    return FunnelTables(**{n: read_table(spark, tables_dir, n) for n in names})


def catalog_tables(spark: SparkSession, database: str, names: tuple[str, ...] = TABLE_NAMES,
                   table_names: dict[str, str] | None = None) -> FunnelTables:
    """Bind the funnel tables from one database of the session catalog.

    ``table_names`` maps our names (``leads``, ``calls``...) to the catalog's
    names when they differ.
    """
    mapping = table_names or {}
    return FunnelTables(**{
        n: require_columns(spark.table(f"{database}.{mapping.get(n, n)}"), n) for n in names
    })
