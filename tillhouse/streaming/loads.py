"""Streaming jobs over load files. Loads must arrive complete and in chronological order."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillhouse import schemas
from tillhouse.operators.ranking import keep_first
from tillhouse.schemas import INT, LONG, TIMESTAMP, TEXT
from tillhouse.sources.key_index import KeyIndex
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, TableFiles
from tillhouse.streaming.runner import LiveTable, StreamJob
from tillhouse.warehouse.customers import detect_new_versions
from tillhouse.warehouse.facts import deduplicate_transactions
from tillhouse.warehouse.preparation import (
    prepare_loads,
    parse_scores,
    with_defect_reason,
)

INGESTED_FACTS = LiveTable(
    "facts",
    schemas.build_schema(
        transaction_id=TEXT,
        loaded_at=TIMESTAMP,
        src_seq=LONG,
        transaction_date=TIMESTAMP,
        customer_id=TEXT,
        product_name=TEXT,
        quantity=schemas.QUANTITY,
        price=schemas.PRICE,
        payment_method=TEXT,
        transaction_status=TEXT,
        branch=TEXT,
    ),
)
INGESTED_IDS = KeyIndex("fact_ids", "transaction_id")
QUARANTINE = LiveTable(
    "quarantine", StructType([*schemas.STAGE_TRANSACTIONS, StructField("defect", TEXT)])
)
TIER_HISTORY = LiveTable(
    "tier_history",
    schemas.build_schema(
        customer_id=TEXT,
        version_no=INT,
        value_tier=TEXT,
        segment=TEXT,
        recency=INT,
        monetary=schemas.MONETARY,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BooleanType(),
    ),
    # A version is written when it opens and again when it closes; the closed row takes precedence.
    merge=lambda df: keep_first(df, ["customer_id", "version_no"], ["is_current"]),
)


def build_fact_ingest_job() -> StreamJob:
    """Build a job that cleans each load and appends new transactions to ``INGESTED_FACTS``.

    Invalid rows go to ``QUARANTINE``. Deduplication uses an index of all stored IDs rather than a
    watermark, so even very late duplicates are detected.
    """

    def append_new_facts(store: Store, loads: DataFrame) -> dict[str, TableFiles]:
        new_facts = deduplicate_transactions(
            INGESTED_IDS.unseen(store, prepare_loads(loads))
        )
        new_facts = materialize(new_facts.select(*INGESTED_FACTS.schema.names))
        return store.gather(
            partial(INGESTED_FACTS.add, store, new_facts),
            partial(INGESTED_IDS.add, store, new_facts),
        )

    def update(store: Store, loads: DataFrame) -> dict[str, TableFiles]:
        invalid_rows = with_defect_reason(loads).dropna(subset="defect")
        return store.gather(
            partial(append_new_facts, store, loads),
            partial(QUARANTINE.add, store, invalid_rows),
        )

    return StreamJob(schemas.STAGE_TRANSACTIONS, update)


def tier_history() -> StreamJob:
    """Build a job that applies tier changes from score loads to ``TIER_HISTORY`` (SCD Type 2)."""

    def update(store: Store, loads: DataFrame) -> dict[str, TableFiles]:
        scores = materialize(parse_scores(loads))
        current = TIER_HISTORY.read(store, scores.select("customer_id")).filter(
            "is_current"
        )
        row_number = F.row_number().over(
            Window.partitionBy("customer_id").orderBy("loaded_at")
        )
        new_versions = detect_new_versions(scores, current).withColumns(
            {
                "is_first": row_number == 1,
                "version_no": F.zeroifnull("former.version_no") + row_number,
                "is_current": F.col("valid_to").isNull(),
            }
        )
        opened = F.struct(*TIER_HISTORY.schema.names)
        closed = F.when(
            F.col("is_first"), _close_version(F.col("former"), at=F.col("valid_from"))
        )
        changes = new_versions.select(
            F.inline(F.array_compact(F.array(opened, closed)))
        )
        return TIER_HISTORY.add(store, changes)

    return StreamJob(schemas.STAGE_RFM, update)


def _close_version(version: Column, at: Column) -> Column:
    """Close a stored version, failing the batch if ``at`` is on or before its ``valid_from``."""
    stale_load_error = F.raise_error(
        "a score load is no newer than a version that it would close"
    )
    valid_to = F.when(at <= version["valid_from"], stale_load_error).otherwise(at)
    return version.withField("valid_to", valid_to).withField("is_current", F.lit(False))
