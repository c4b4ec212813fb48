"""Material lot traceability. The exams table stores one lot per exam, but recalls need all lots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    trim,
    upper,
)

from wardhouse.defaults import CURRENT_RUN
from wardhouse.extracts.exams import STOCK_KEY, get_site_exams
from wardhouse.operators.expansion import repeat_rows
from wardhouse.operators.joins import (
    join_children,
    left_join_dimensions,
    join_parent,
    inner_join_dimensions,
)
from wardhouse.operators.sizing import materialize_if_large
from wardhouse.sources import Landing, Sources


def exam_material_lots(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Join site exams to their stock rows. Exams with none get one row with `has_stock` false.

    Duplicate stock rows are collapsed into one row with a count for the join, then re-expanded.
    """
    sources = Sources(spark, landing, run)
    exams = get_site_exams(sources, "dt_data").select(
        *STOCK_KEY, "cd_empresa", "dt_data"
    )
    stock = sources.table("estoques_controle")
    stock = materialize_if_large(
        stock.groupBy(*stock.columns).agg(count("*").alias("copies")), "stock"
    )
    [max_copies] = stock.agg(F.max("copies")).first()
    exam_stock = join_children(materialize_if_large(exams, "exams"), stock, STOCK_KEY)
    exam_stock = repeat_rows(
        exam_stock, coalesce("copies", lit(1)), "copy", at_most=max_copies
    )
    return left_join_dimensions(
        exam_stock, sources.lookup("materiais", "cd_material", "ds_material")
    ).select(
        "cd_empresa",
        "cd_exame",
        "dt_data",
        isnotnull("copies").alias("has_stock"),
        "cd_material",
        "ds_material",
        "ds_lote",
    )


def material_lot_exposure(
    spark: SparkSession, landing: Landing, run: int = CURRENT_RUN
) -> DataFrame:
    """Count distinct exams, patients and sites per lot, with the first and last dates of use.

    Lot numbers are trimmed and uppercased. Materials are matched by label across sources.
    """
    sources = Sources(spark, landing, run)
    materials = sources.lookup("materiais", "cd_material", "ds_material")
    lots = (
        inner_join_dimensions(sources.table("estoques_controle"), materials)
        .select(*STOCK_KEY, "ds_material", upper(trim("ds_lote")).alias("lot"))
        .filter(isnotnull("ds_material") & (col("lot") != ""))
        .distinct()
    )
    exams = get_site_exams(sources, "dt_data", "cd_paciente")
    return (
        join_parent(
            materialize_if_large(lots, "lots"),
            exams,
            STOCK_KEY,
            spread_by=["ds_material", "lot"],
        )
        .groupBy("ds_material", "lot")
        .agg(
            count_distinct("source_db", "cd_exame").alias("exams"),
            count_distinct("source_db", "cd_paciente").alias("patients"),
            count_distinct("cd_empresa").alias("sites"),
            F.min("dt_data").alias("first_used"),
            F.max("dt_data").alias("last_used"),
        )
    )
