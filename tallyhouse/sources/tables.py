"""The replicated source tables and their declared schemas.

An explicit schema avoids a schema inference job on each read and defines the columns the models can rely on.
ERP tables keep the ERP's own field names; ``docs/sources.md`` explains them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY_TYPE = "decimal(15,2)"
QTY = "decimal(13,3)"
LOCALIZED_TEXTS_TYPE = "array<struct<spras: string, txt: string>>"

# Schema of one site's daily export. The site and date are encoded in the export's name.
WEB_EVENT_EXPORT_SCHEMA = """
    user_pseudo_id string, event_timestamp long, event_name string,
    event_params array<struct<key: string, value: struct<string_value: string, int_value: long>>>,
    event_value_in_usd double, traffic_source struct<name: string, medium: string, source: string>,
    geo struct<country: string>, ecommerce struct<total_item_quantity: long, purchase_revenue: double>
"""

SCHEMAS = {
    "config_entries": """
        tabname string, bukrs string, waers string, periv string, land1 string, xkale string,
        bdatj int, bumon int, butag int, poper int, reljr int,
        kurst string, fcurr string, tcurr string, gdatu string, ukurs decimal(9,5), ffact int, tfact int,
        currdec int, msehi string, dimid string, zaehl int, nennr int, exp10 int, addko decimal(9,6),
        datum date, ltext string, ring array<struct<lon: double, lat: double>>
    """,
    "hierarchy_nodes": f"""
        node string, hier_type string, extract_date date, parent string, stufe int,
        ranges array<struct<valfrom: string, valto: string>>, texts {LOCALIZED_TEXTS_TYPE}
    """,
    "business_partners": """
        partner_id string, koart string, name1 string, land1 string, pstlz string, ort01 string,
        regio string, spras string,
        addresses array<struct<date_from: date, date_to: date, name1: string, street: string,
            house_num: string, city: string, post_code: string, country: string>>,
        esg_scores array<struct<load_date: long, esg_ranking_score: long>>
    """,
    "material_master": f"""
        matnr string, mtart string, meins string, prdha string, mhdhb int,
        ntgew {QTY}, gewei string, tempb {QTY}, tempu string, texts {LOCALIZED_TEXTS_TYPE},
        valuations array<struct<werks: string, month_start: date, stprs: {MONEY_TYPE}, verpr: {MONEY_TYPE},
            salk3: {MONEY_TYPE}>>,
        batches array<struct<charg: string, hsdat: date>>,
        stocks array<struct<werks: string, lgort: string, labst: {QTY}, insme: {QTY}, speme: {QTY},
            retme: {QTY}, umlme: {QTY}>>,
        components array<struct<stlal: string, posnr: string, idnrk: string, menge: {QTY}>>
    """,
    "journal_lines": f"""
        belnr string, bukrs string, buzei string, rldnr string, blart string, bstat string,
        xreversal string, budat date, bldat date, racct string, glaccount_type string, koart string,
        shkzg string, dmbtr {MONEY_TYPE}, hwaer string, rcntr string, prctr string, kunnr string, lifnr string,
        zfbdt date, zbd1t int, zbd2t int, zbd3t int, zbd1p decimal(5,2), skfbt {MONEY_TYPE},
        rebzg string, rebzt string, umskz string, zlspr string, ktosl string, augdt date, augbl string,
        ebeln string, ebelp string, zekkn string, menge {QTY}, sgtxt string, recordstamp timestamp
    """,
    "sales_doc_log": f"""
        log_id long, vbeln string, posnr string, vbtyp string, bukrs string, vkorg string, kunnr string,
        matnr string, werks string, erdat date, menge {QTY}, bmeng {QTY}, netpr {MONEY_TYPE}, mwsbp {MONEY_TYPE},
        waerk string, abgru string, lifsk string, gbsta string, lfdat date, podat date,
        vgbel string, vgpos string, aubel string, aupos string,
        conditions array<struct<kschl: string, koaid: string, krech: string, kinak: string, kfkiv: string,
            kwert: {MONEY_TYPE}>>,
        partners array<struct<parvw: string, posnr: string, kunnr: string>>,
        arktx string, recordstamp timestamp, operation_flag string, landed_at timestamp
    """,
    "purchase_items": f"""
        ebeln string, ebelp string, bukrs string, bsart string, pstyp string, lifnr string, bedat date,
        matnr string, werks string, menge {QTY}, netpr {MONEY_TYPE}, waers string,
        untto decimal(5,2), uebto decimal(5,2), elikz string, retpo string,
        schedule array<struct<etenr: string, eindt: date, menge: {QTY}, wemng: {QTY}, wamng: {QTY}>>,
        assignments array<struct<zekkn: string, kostl: string, menge: {QTY}>>,
        confirmations array<struct<eindt: date, menge: {QTY}>>
    """,
    "stock_movements": f"""
        mblnr string, zeile string, budat date, bukrs string, werks string, lgort string, matnr string,
        charg string, bwart string, insmk string, sobkz string, shkzg string, menge {QTY}, meins string,
        dmbtr {MONEY_TYPE}, waers string, ebeln string, ebelp string, recordstamp timestamp
    """,
    "crm_records": """
        id string, object_name string, record_name string, owner_id string, account_id string,
        status string, priority string, industry string, country string, lead_source string,
        email string, phone string, postal_code string, is_converted boolean,
        converted_opportunity_id string, amount double, probability double, close_date date,
        is_closed boolean, is_won boolean, closed_at timestamp, who_id string, what_id string,
        activity_date date, end_date date, description string, created_at timestamp, custom_fields string,
        is_deleted boolean, is_archived boolean, systemmodstamp timestamp, recordstamp timestamp
    """,
    "web_events": f"property_id long, event_date string, {WEB_EVENT_EXPORT_SCHEMA}",
    "ad_api_records": """
        record_id long, platform string, report string, object_id long, campaign_id long, adgroup_id long,
        report_date date, country string, placement string, payload string, recordstamp timestamp
    """,
    "ad_outcomes": f"""
        outcome_id long, platform string, grain string, campaign_id long, adgroup_id long, placement string,
        report_date date, reach long, watched array<struct<progress: int, views: long>>,
        conversions array<struct<quantity: long, unit_cost: {MONEY_TYPE}>>, recordstamp timestamp
    """,
    "feed_lines": "file_name string, line_no long, feed string, modified_at timestamp, line string",
}

# Arrival timestamp column of each table that is continuously appended to.
ARRIVAL_TIME_COLUMNS = {
    "journal_lines": "recordstamp",
    "sales_doc_log": "landed_at",
    "stock_movements": "recordstamp",
    "crm_records": "recordstamp",
    "ad_api_records": "recordstamp",
    "ad_outcomes": "recordstamp",
    "feed_lines": "modified_at",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def infer_evolved_schema(spark: SparkSession, path: str, table_name: str) -> StructType:
    """Return the table's declared schema, followed by any additional columns found in the files under ``path``."""
    declared_schema = (
        StructType.fromDDL(SCHEMAS[table_name])
        if table_name in SCHEMAS
        else StructType()
    )
    inferred_schema = spark.read.parquet(path, mergeSchema=True).schema
    return StructType(
        [
            *declared_schema,
            *(
                field
                for field in inferred_schema
                if field.name.lower() not in declared_schema.names
            ),
        ]
    )
