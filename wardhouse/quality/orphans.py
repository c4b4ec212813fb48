"""Referential integrity checks for null and orphaned foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from wardhouse.defaults import CURRENT_RUN, LEDGER_SOURCE
from wardhouse.functions.codes import decode
from wardhouse.operators.merge import union_all
from wardhouse.sources import Landing, Sources

# The foreign key columns to check in each table, and the table or lookup that each references.
FOREIGN_KEYS = {
    "atendimentos": {
        "cd_sala": "salas",
        "cd_medico": "medicos",
        "cd_revisor": "medicos",
        "cd_paciente": "pacientes",
    },
    "exames": {
        "cd_atendimento": "atendimentos",
        "cd_procedimento": "procedimentos",
        "cd_plano": "planos",
        "cd_medico": "medicos",
    },
    "estoques_controle": {"cd_exame": "exames", "cd_material": "materiais"},
    "pagamentos": {"cd_lancamento": "lancamentos"},
    "lancamentos": {"cd_conta": "contas", "cd_fornecedor": "fornecedores"},
}

# Primary keys of the referenced standalone tables. All other targets are lookups.
PRIMARY_KEYS = {
    "medicos": "cd_medico",
    "pacientes": "cd_paciente",
    "atendimentos": "cd_atendimento",
    "exames": "cd_exame",
    "lancamentos": "cd_lancamento",
}

# Names are encoded as indexes into these lists to reduce shuffle size.
CHECKED_COLUMNS = [
    f"{table}.{column}" for table, columns in FOREIGN_KEYS.items() for column in columns
]
REFERENCED_TABLES = sorted(
    {target for columns in FOREIGN_KEYS.values() for target in columns.values()}
)


def _with_source_db(sources: Sources, table_name: str) -> DataFrame:
    df = sources.table(table_name)
    if "source_db" in df.columns:
        return df
    return df.withColumn("source_db", lit(LEDGER_SOURCE))


def _referenced_ids(sources: Sources, table_name: str) -> DataFrame:
    """Unpivot a table's foreign keys in a single scan, giving one row per input row and key."""
    stack_args = [
        f"{CHECKED_COLUMNS.index(f'{table_name}.{column}')}, {REFERENCED_TABLES.index(target)}, {column}"
        for column, target in FOREIGN_KEYS[table_name].items()
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (checked, target, id)"
    )
    return _with_source_db(sources, table_name).selectExpr("source_db", stack_expr)


def _existing_ids(sources: Sources) -> DataFrame:
    lookup_ids = sources.table("cadastros").selectExpr(
        "source_db", "ds_tabela", "cd_item"
    )
    table_ids = (
        _with_source_db(sources, name)
        .select("source_db", lit(name), key)
        .toDF(*lookup_ids.columns)
        for name, key in PRIMARY_KEYS.items()
    )
    target_index = decode(
        col("ds_tabela"), {name: i for i, name in enumerate(REFERENCED_TABLES)}
    )
    return union_all([lookup_ids, *table_ids]).select(
        "source_db",
        target_index.alias("target"),
        col("cd_item").alias("id"),
        lit(True).alias("exists"),
    )


def orphan_reference_report(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Count rows with a null or orphaned foreign key, per column and source.

    These are the rows that the extracts drop or leave without a label. Rows are aggregated by id
    before the join to avoid skew from hot keys and nulls.
    """
    sources = Sources(spark, landing, run)
    referenced_ids = union_all(_referenced_ids(sources, name) for name in FOREIGN_KEYS)
    is_null = isnull("id")
    is_orphan = ~is_null & isnull("exists")
    return (
        referenced_ids.groupBy("checked", "source_db", "target", "id")
        .count()
        .join(_existing_ids(sources), ["source_db", "target", "id"], "left")
        .groupBy(lit(CHECKED_COLUMNS)[col("checked")].alias("ref_name"), "source_db")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_rows"),
            F.sum(when(is_orphan, col("count")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )
