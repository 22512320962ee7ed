"""Material master data: localized texts, components, measures and production orders."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import null_to_empty_array, get_localized_text
from tallyhouse.functions.logic import explode_literals
from tallyhouse.functions.money import QUANTITY_TYPE
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.units import convert_units
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.products import NAMING_LANGUAGE, current_products
from tallyhouse.settings import DEFAULTS, Settings

# Maps each material measure to (value column, unit column, reporting unit).
MEASURES = {"weight": ("ntgew", "gewei", "KG"), "temperature": ("tempb", "tempu", "GC")}


def with_material(
    df: DataFrame, materials: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add the given material master columns by joining on ``matnr``."""
    return join_lookup(df, materials.select("matnr", *columns), ["matnr"], how)


def localize(df: DataFrame, languages: Collection[str], output_col: str) -> DataFrame:
    """Explode master data to one row per language (``spras``), adding its text from ``texts`` as ``output_col``."""
    return df.withColumn("spras", explode_literals(languages)).withColumn(
        output_col, get_localized_text("texts", F.col("spras"))
    )


def enrich_materials(
    materials: DataFrame, products: DataFrame, languages: Collection[str]
) -> DataFrame:
    """Return one row per material and language with its localized text, all texts and top-down category path."""
    with_lineage = join_lookup(
        materials, products.select(F.col("node").alias("prdha"), "lineage"), ["prdha"]
    )
    categories = F.transform(
        "lineage",
        lambda level: F.struct(
            level["node"].alias("node"),
            get_localized_text(level["texts"], F.col("spras")).alias("txt"),
        ),
    )
    return localize(with_lineage, languages, "material_text").select(
        "matnr",
        "spras",
        F.col("mtart").alias("material_type"),
        F.col("meins").alias("base_unit"),
        "material_text",
        F.sort_array(
            F.array_distinct(F.array_compact(null_to_empty_array("texts.txt")))
        ).alias("all_texts"),
        null_to_empty_array(categories).alias("categories"),
    )


def material_master_localized(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the material dimension in each reporting language, including each material's product category path."""
    context = Context(spark, data_dir, settings)
    return enrich_materials(
        context.table("material_master"), current_products(context), settings.languages
    )


def explode_components(materials: DataFrame) -> DataFrame:
    """Return one row per component entry that references a known material. Components are not expanded recursively."""
    bom_entries = materials.select(
        "matnr", F.posexplode("components").alias("index", "entry")
    ).select(
        "matnr",
        (F.col("index") + 1).alias("entry_no"),
        "entry.stlal",
        "entry.posnr",
        F.col("entry.idnrk").alias("component"),
        F.col("entry.menge").cast(QUANTITY_TYPE).alias("quantity"),
    )
    components = materials.select(
        F.col("matnr").alias("component"),
        F.col("mtart").alias("component_type"),
        F.col("meins").alias("component_unit"),
        get_localized_text("texts", NAMING_LANGUAGE).alias("component_text"),
        (F.size(null_to_empty_array("components")) > 0).alias("is_assembly"),
    )
    return join_lookup(bom_entries, components, ["component"], "inner")


def bill_of_materials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the single-level bill of materials (BOM): each material's direct components per BOM alternative."""
    return explode_components(
        Context(spark, data_dir, settings).table("material_master")
    )


def convert_measures(materials: DataFrame, units: DataFrame) -> DataFrame:
    """Unpivot each material's non-null :data:`MEASURES` into rows and convert them to their reporting units."""
    measure_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(value_col).alias("figure"),
            F.col(unit_col).alias("from_unit"),
            F.lit(target_unit).alias("to_unit"),
        )
        for measure, (value_col, unit_col, target_unit) in MEASURES.items()
    )
    unpivoted = materials.select("matnr", F.inline(F.array(*measure_structs))).filter(
        F.col("figure").isNotNull()
    )
    converted = convert_units(unpivoted, units, "figure")
    return converted.select(
        "matnr", "measure", "from_unit", "to_unit", "outcome", "converted"
    )


def unit_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert material weights to kilograms and storage temperatures to Celsius, reporting the reason for any failure."""
    context = Context(spark, data_dir, settings)
    return convert_measures(
        context.table("material_master"), context.lookups.table("units")
    )


def production_order_statuses(
    orders: DataFrame, items: DataFrame, status_texts: DataFrame
) -> DataFrame:
    """Return one row per production order item and order status, dropping statuses missing from ``status_texts``.

    Args:
        orders: One row per ``order_id``, with a ``status_codes`` array.
        items: Order items with an ``order_id`` column.
        status_texts: One row per ``status_code``.
    """
    statuses = orders.withColumn("status_code", F.explode("status_codes")).drop(
        "status_codes"
    )
    return items.join(
        join_lookup(statuses, status_texts, ["status_code"], "inner"), "order_id"
    )
