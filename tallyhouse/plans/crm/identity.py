"""Identity resolution for audience segments against an external identity service, using hashed keys only."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null
from tallyhouse.functions.parsing import strip_white_space
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.plans.replication.crm import crm_records, get_active_records
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset

SEGMENT_INDUSTRIES = ("Media", "Entertainment", "Manufacturing")

# Field combinations that the identity service matches on, from most to least reliable.
MATCH_RULES = (
    ("name", "email"),
    ("name", "phone"),
    ("name", "postal_code"),
    ("email",),
    ("phone",),
)

# Smaller segments are not resolved because their members could be re-identified.
MIN_SEGMENT_SIZE = 100

INPUTS, IDENTITIES = "inputs", "identities"


def derive_match_keys(people: DataFrame) -> DataFrame:
    """Deduplicate people within each ``segment_name`` and derive a hashed key from the first applicable match rule.

    Args:
        people: DataFrame with ``lead_id``, ``segment_name``, ``name``, ``email``, ``phone`` and ``postal_code``.
    """
    normalized_columns = {
        "name": strip_white_space(F.translate("name", ".", "")),
        "email": strip_white_space("email"),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
        "postal_code": strip_white_space("postal_code"),
    }
    candidates = (
        _match_rule_candidate(rule_no, fields)
        for rule_no, fields in enumerate(MATCH_RULES, start=1)
    )
    return (
        people.groupBy("segment_name", *normalized_columns)
        .agg(F.max("lead_id").alias("lead_id"))
        .withColumns(normalized_columns)
        .withColumn("rule", F.coalesce(*candidates))
        .select(
            "lead_id",
            "segment_name",
            "rule.rule_no",
            F.sha1(F.lower("rule.text")).alias("match_key"),
        )
    )


def identity_match_keys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    industries: Collection[str] = SEGMENT_INDUSTRIES,
) -> DataFrame:
    """Return hashed match keys for the leads in ``industries``, treating each industry as an audience segment."""
    leads = get_active_records(crm_records(Context(spark, data_dir, settings)), "Lead")
    people = leads.filter(F.col("industry").isin(*industries))
    return derive_match_keys(
        people.withColumnsRenamed(
            {"id": "lead_id", "industry": "segment_name", "record_name": "name"}
        )
    )


def enqueue_inputs(dataset: Dataset, match_keys: DataFrame) -> None:
    """Append new rows from :func:`derive_match_keys` to the inputs table, marked as unprocessed."""
    new_inputs = match_keys.select("lead_id", "segment_name", "match_key")
    with dataset.update() as update:
        if INPUTS in dataset.tables:
            new_inputs = new_inputs.subtract(dataset.read(INPUTS).drop("is_processed"))
        else:
            update.replace(
                IDENTITIES,
                new_inputs.select(
                    "segment_name", F.col("match_key").alias("identity")
                ).limit(0),
            )
        update.append(INPUTS, new_inputs.withColumn("is_processed", F.lit(False)))


def resolve_segments(
    dataset: Dataset, directory: DataFrame, min_size: int = MIN_SEGMENT_SIZE
) -> None:
    """Resolve identities for segments with at least ``min_size`` unprocessed inputs.

    Matched identities are stored, and all inputs in those segments are marked as processed. Both tables are
    updated in one commit, so an interrupted run leaves its inputs pending for the next run.

    Args:
        directory: Lookup table from the identity service, with one ``identity`` per known ``match_key``.
    """
    inputs = dataset.read(INPUTS)
    due_segments = (
        inputs.filter(~F.col("is_processed"))
        .groupBy("segment_name")
        .count()
        .filter(F.col("count") >= min_size)
    )
    if due_segments.isEmpty():
        return
    inputs = join_lookup(
        inputs,
        due_segments.select("segment_name", F.lit(True).alias("is_due")),
        ["segment_name"],
    )
    pending_inputs = inputs.filter(F.col("is_due") & ~F.col("is_processed"))
    matches = join_lookup(pending_inputs, directory, ["match_key"], "inner").select(
        "segment_name", "identity"
    )
    tables = {
        IDENTITIES: dataset.read(IDENTITIES).unionByName(matches).distinct(),
        INPUTS: inputs.withColumn(
            "is_processed", F.coalesce("is_due", "is_processed")
        ).drop("is_due"),
    }
    with dataset.update() as update:
        update.replace_all(tables)


def segment_report(dataset: Dataset) -> DataFrame:
    """Count the stored inputs, processed inputs and resolved identities per segment."""
    identity_counts = (
        dataset.read(IDENTITIES)
        .groupBy("segment_name")
        .agg(F.count("*").alias("identities"))
    )
    return (
        dataset.read(INPUTS)
        .groupBy("segment_name")
        .agg(
            F.count("*").alias("inputs"), F.count_if("is_processed").alias("processed")
        )
        .join(identity_counts, "segment_name", "left")
        .withColumn("identities", fill_null("identities", 0))
    )


def audience_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enqueue new leads, resolve eligible segments against ``identity_directory``, and return the segment report."""
    context = Context(spark, data_dir, settings)
    dataset = context.dataset("audience_identities")
    enqueue_inputs(dataset, identity_match_keys(spark, data_dir, settings))
    resolve_segments(dataset, context.table("identity_directory"))
    return segment_report(dataset)


def _match_rule_candidate(rule_no: int, fields: tuple[str, ...]) -> Column:
    """Return a struct of the rule number and its concatenated fields, or null if any field is null."""
    candidate = F.struct(
        F.lit(rule_no).alias("rule_no"), F.concat_ws(" ", *fields).alias("text")
    )
    return F.when(F.concat(*fields).isNotNull(), candidate)
