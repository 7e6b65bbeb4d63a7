"""Restartable warehouse loading with exactly-once semantics.

All unprocessed loads are applied in one run, with the same result as applying them sequentially.
Historical data is neither shuffled nor rewritten: a bucketed index identifies new IDs, and only
the current customer versions are replaced.

A run has two phases. ``begin_loads`` stages and cleans the rows and writes the merged dimensions
as ``pending`` tables. ``finish_loads`` writes and validates the facts, then publishes everything
in one commit. A job interrupted between the phases resumes from the pending tables.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.columns import union_tables, conform_to_schema
from tillhouse.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    check_not_null,
    check_foreign_key,
    check_new_rows_unique,
    check_primary_key,
)
from tillhouse.operators.joins import estimate_key_counts
from tillhouse.schemas import PLACE_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableFiles
from tillhouse.warehouse.customers import (
    TRACKED_COLUMNS,
    merge_versions,
    write_versions,
)
from tillhouse.warehouse.dimensions import (
    preaggregate_loads,
    insert_branches,
    upsert_products,
)
from tillhouse.warehouse.fact_counts import FactCounts, count_facts
from tillhouse.warehouse.facts import (
    deduplicate_transactions,
    resolve_keys,
    write_by_year,
)
from tillhouse.warehouse.layers import (
    CHANGES,
    DATES,
    DIMENSION_KEYS,
    FACT_IDS,
    FACTS,
    TABLE_SCHEMAS,
    QUARANTINE_TABLES,
    SALES,
    STAGED_SCORES,
    STAGED_TRANSACTIONS,
    Warehouse,
    map_to_core_and_mart,
)
from tillhouse.warehouse.load_log import count_changes
from tillhouse.warehouse.mart import date_dimension, sales_table
from tillhouse.warehouse.preparation import prepare_loads, parse_scores
from tillhouse.warehouse.star import Star
from tillhouse.warehouse.validation import with_length_violations

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    "dim_product": ["product_name"],
    "dim_branch": ["branch"],
    "dim_customer": ["customer_id", "valid_from", "is_current"],
    "fact_transactions": ["transaction_date", "product_id", "quantity", "price"],
}
UNIQUE_COLUMNS = {"dim_product": ["product_name"], "dim_branch": PLACE_COLUMNS}

# Table holding the cleaned rows of pending loads, and the name prefix for pending tables.
_PREPARED = "stage/prepared_facts"
_PENDING = "pending/"


def apply_unprocessed_loads(
    warehouse: Warehouse,
    transactions: DataFrame,
    scores: DataFrame,
    *,
    strict: bool = False,
    quarantine: bool = False,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    loads: Sequence[datetime] | None = None,
) -> list[datetime]:
    """Resume any interrupted run, then apply each staged load that is not yet in the load log.

    Returns the loads completed by this call. Resubmitting a completed load is a no-op.
    With ``quarantine``, rows exceeding the core's length limits are quarantined and not loaded.
    With ``strict``, an oversized or unparseable value rejects the loads without changing any table.
    Pass the result of ``list_staged_loads`` as ``loads`` to avoid a scan of the staged rows.
    """
    resumed = finish_loads(warehouse)
    options = {"strict": strict, "quarantine": quarantine, "tracked": tracked}
    begin_loads(warehouse, transactions, scores, loads=loads, **options)
    return resumed + finish_loads(warehouse)


def list_staged_loads(*staged: DataFrame) -> list[datetime]:
    """Return the distinct load timestamps in the given tables, oldest first."""
    load_times = (
        union_tables(*(df.select("loaded_at") for df in staged)).dropna().distinct()
    )
    return sorted(row.loaded_at for row in load_times.collect())


def filter_by_loads(staged: DataFrame, loads: Sequence[datetime]) -> DataFrame:
    """Return the staged rows that belong to the given loads."""
    return staged.filter(
        F.col("loaded_at").isin([timestamp_literal(load) for load in loads])
    )


def begin_loads(
    warehouse: Warehouse,
    transactions: DataFrame,
    scores: DataFrame,
    *,
    strict: bool = False,
    quarantine: bool = False,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    loads: Sequence[datetime] | None = None,
) -> None:
    """Stage and clean unprocessed loads and merge their dimensions, without publishing them."""
    if warehouse.notes["pending_loads"]:
        raise RuntimeError("an earlier pass must be finished first")
    completed = list_staged_loads(warehouse.read(CHANGES))
    unprocessed = find_unprocessed_loads(completed, transactions, scores, loads=loads)
    if not unprocessed:
        return
    inputs = {STAGED_TRANSACTIONS: transactions, STAGED_SCORES: scores}
    tables = {
        name: conform_to_schema(filter_by_loads(df, unprocessed), TABLE_SCHEMAS[name])
        for name, df in inputs.items()
    }
    if quarantine and not strict:
        for name, quarantine_table in QUARANTINE_TABLES.items():
            validated = with_length_violations(tables[name])
            is_valid = F.size("violations") == 0
            tables |= {
                name: validated.filter(is_valid).drop("violations"),
                quarantine_table: validated.filter(~is_valid),
            }
    written = {
        name: TableFiles(name, TABLE_SCHEMAS[name])
        for name in QUARANTINE_TABLES.values()
    }
    written |= warehouse.write_all(tables)
    with scratch_scope(warehouse.spark):
        typed_scores = parse_scores(
            warehouse.read_files(written[STAGED_SCORES]), strict
        )
        prepared = prepare_loads(
            warehouse.read_files(written[STAGED_TRANSACTIONS]), strict
        )
        written[_PREPARED] = warehouse.write(_PREPARED, prepared)
        prepared = warehouse.read_files(written[_PREPARED])
        written |= _write_dimensions(warehouse, prepared, typed_scores, tracked)

    pending = {_PENDING + name: files for name, files in written.items()}
    warehouse.commit(pending, pending_loads=[load.isoformat() for load in unprocessed])


def find_unprocessed_loads(
    completed: Sequence[datetime],
    *staged: DataFrame,
    loads: Sequence[datetime] | None = None,
) -> list[datetime]:
    """Return the staged loads that are not in ``completed``.

    Raises ``ValueError`` if one predates the latest completed load, as it would corrupt history.
    """
    unprocessed = sorted(set(loads or list_staged_loads(*staged)) - set(completed))
    if unprocessed and completed and unprocessed[0] < completed[-1]:
        raise ValueError(
            f"load {unprocessed[0]} is older than the completed load {completed[-1]}"
        )
    return unprocessed


def _write_dimensions(
    warehouse: Warehouse, prepared: DataFrame, scores: DataFrame, tracked: Sequence[str]
) -> dict[str, TableFiles]:
    core = warehouse.core()
    reserved = warehouse.notes["reserved_keys"]
    aggregated = materialize(preaggregate_loads(prepared))
    prices = aggregated.filter("is_product")
    locations = aggregated.filter("NOT is_product")
    small_dimensions = {
        "core/dim_product": partial(
            upsert_products, core.products, prices, reserved["product_id"]
        ),
        "core/dim_branch": partial(
            insert_branches, core.branches, locations, reserved["branch_id"]
        ),
    }

    def merge_current_versions() -> dict[str, TableFiles]:
        max_key_expr = F.greatest(F.max("customer_sk"), F.lit(reserved["customer_sk"]))
        (max_key,) = core.customers.agg(max_key_expr).first()
        merged = merge_versions(
            core.customers.filter("is_current"), scores, prepared, max_key, tracked
        )
        return {"core/dim_customer": write_versions(warehouse, merged)}

    return warehouse.gather(
        partial(warehouse.write_all, small_dimensions), merge_current_versions
    )


def finish_loads(warehouse: Warehouse) -> list[datetime]:
    """Append the pending loads' facts, republish the mart, commit, and return those loads.

    On a constraint violation, the pending loads are discarded and ``ConstraintError`` is raised.
    """
    loads = [datetime.fromisoformat(load) for load in warehouse.notes["pending_loads"]]
    if not loads:
        return []
    dimensions = {
        name: warehouse.tables[f"{_PENDING}core/{name}"] for name in DIMENSION_KEYS
    }
    merged = Star(lambda name: warehouse.read_files(dimensions[name]))

    with scratch_scope(warehouse.spark):
        prepared = warehouse.read(_PENDING + _PREPARED)
        new_transactions = FACT_IDS.unseen(
            warehouse, deduplicate_transactions(prepared)
        )
        resolved = resolve_keys(
            new_transactions, merged, estimate_key_counts(prepared, ["customer_id"])
        )
        fact_files = write_by_year(warehouse, FACTS, resolved)
        added = merged.with_facts(warehouse.read_files(fact_files))
        counts = count_facts(added.facts, DIMENSION_KEYS.values())
        steps = {
            "check": partial(_check_constraints, added, counts),
            "derive": partial(_extend_derived_tables, warehouse, added, loads, counts),
        }
        try:
            tables = run_concurrently(warehouse.spark, steps)["derive"]
        except ConstraintError:
            warehouse.commit({}, pending_loads=[])
            raise

    dimensions["dim_customer"] = warehouse.with_partitions_replaced(
        "core/dim_customer", dimensions["dim_customer"], ["is_current=true"]
    )
    tables |= {
        FACTS: warehouse.appended(FACTS, fact_files),
        **map_to_core_and_mart(dimensions),
    }
    for name in (*QUARANTINE_TABLES, *QUARANTINE_TABLES.values()):
        tables[name] = warehouse.appended(name, warehouse.tables[_PENDING + name])
    warehouse.commit(tables, pending_loads=[])
    log.info("Completed loads: %s", ", ".join(map(str, loads)))
    return loads


def bootstrap_warehouse(warehouse: Warehouse, source: Star) -> None:
    """Initialize an empty warehouse from existing core tables and publish its mart.

    Source data is not validated or repaired. Keys referenced by the facts are reserved even if
    they have no dimension row, so they cannot be assigned to later rows.
    """
    if not warehouse.is_empty():
        raise ValueError(f"{warehouse.root} is not empty")
    null_timestamps = dict.fromkeys(
        ["inserted_at", "closed_at"], timestamp_literal(None)
    )
    facts = conform_to_schema(source.facts.drop("loaded_at"), TABLE_SCHEMAS[FACTS])
    added = Star(
        lambda name: source.table(name).withColumns(null_timestamps)
    ).with_facts(facts)
    max_keys = [
        F.greatest(F.max(key), F.lit(0)).alias(key) for key in DIMENSION_KEYS.values()
    ]

    steps = {
        "facts": partial(write_by_year, warehouse, FACTS, facts),
        "derived": partial(_extend_derived_tables, warehouse, added, [None]),
        "keys": facts.agg(*max_keys).first,
        "dim_customer": partial(write_versions, warehouse, source.customers),
    }
    for name in ("dim_product", "dim_branch"):
        steps[name] = partial(warehouse.write, f"core/{name}", source.table(name))
    results = run_concurrently(warehouse.spark, steps)

    dimensions = map_to_core_and_mart({name: results[name] for name in DIMENSION_KEYS})
    tables = {FACTS: results["facts"], **dimensions, **results["derived"]}
    warehouse.commit(tables, reserved_keys=results["keys"].asDict())


def _check_constraints(added: Star, counts: FactCounts) -> None:
    """Enforce primary key, foreign key, not-null and unique constraints on a run's output."""
    # Spark uses file statistics to skip files without nulls, but cannot for a timestamp column.
    date_column, *other_columns = REQUIRED_COLUMNS["fact_transactions"]
    fact_checks = [
        check_primary_key(added.facts, "transaction_id"),
        check_not_null(counts.days, [date_column], counted=True),
        check_not_null(added.facts, other_columns),
    ]
    checks = {"fact_transactions": fact_checks}
    for name, key in DIMENSION_KEYS.items():
        table = added.table(name)
        checks[name] = [
            check_primary_key(table, key),
            check_not_null(table, REQUIRED_COLUMNS[name]),
        ]
        fact_checks.append(
            check_foreign_key(counts.by_key[key], table, key, counted=True)
        )
    is_new = F.col("inserted_at").isNotNull()
    for name, columns in UNIQUE_COLUMNS.items():
        checks[name].append(check_new_rows_unique(added.table(name), columns, is_new))
    enforce_constraints(checks)


def _extend_derived_tables(
    warehouse: Warehouse,
    added: Star,
    loads: Sequence[datetime | None],
    counts: FactCounts | None = None,
) -> dict[str, TableFiles]:
    """Incrementally update the sales table, date dimension, ID index and load log.

    Existing facts and the dimension attributes copied to their sales rows are immutable, so the
    mart only needs to process new facts.
    """
    counts = counts or count_facts(added.facts)
    dates = warehouse.read(DATES).unionByName(date_dimension(counts.days)).distinct()

    def write_sales_and_log() -> dict[str, TableFiles]:
        sales = sales_table(added, "loaded_at", key_counts=counts.sample)
        sales_files = write_by_year(warehouse, SALES, sales)
        changes = count_changes(
            added, counts.days, warehouse.read_files(sales_files), loads
        )
        written = {SALES: sales_files, CHANGES: warehouse.write(CHANGES, changes)}
        return {
            name: warehouse.appended(name, files) for name, files in written.items()
        }

    return warehouse.gather(
        write_sales_and_log,
        partial(warehouse.write_all, {DATES: dates}),
        partial(FACT_IDS.add, warehouse, added.facts),
    )
