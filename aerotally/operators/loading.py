"""Load a store by copying existing tables and appending raw batches with constraints enforced."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerotally.functions.cipher import Cipher
from aerotally.functions.temporal import SNAPSHOT_DATE
from aerotally.operators.combine import run_concurrently, union_by_name
from aerotally.operators.delivery import StagedDelivery
from aerotally.operators.encryption import (
    ensure_encryption_key,
    encrypt_tickets,
    encrypt_ticket_lines,
)
from aerotally.operators.layouts import get_default_bucket_count
from aerotally.operators.lines import (
    BATCH_KEYS,
    LINE,
    line_checksum,
    filter_lines_by_target,
)
from aerotally.operators.numbering import with_row_number
from aerotally.operators.roster import ROSTER_TABLE, enrol
from aerotally.operators.skew import can_broadcast, prefilter_by_key_ranges, skewed_join
from aerotally.operators.validation import lookup_by_target_table, get_max_identity_keys
from aerotally.sources.dataset import Dataset, OverlayDataset
from aerotally.sources.layouts import TICKETS_BY_FLIGHT
from aerotally.sources.schema import (
    EMPLOYEES,
    LOAD_LINES_SCHEMA,
    TABLES,
    Table,
    group_by_dependency_tier,
)
from aerotally.sources.scratch import materialize, materialize_and_count, release
from aerotally.sources.store import Transaction, Snapshot, Store

# Audit tables: every processed batch, and the lines of the rejected batches.
LOAD_BATCHES = "load_batches"
REJECTED_LINES = "rejected_lines"

# Labels that distinguish batch appends from streaming appends.
LOADED_LABEL = "loaded"
STREAMED_LABEL = "streamed"

_LINEAGE_COLUMNS = ["line_id", "batch_id"]


def copy_tables(
    txn: Transaction,
    base: Dataset,
    table_names: Iterable[str],
    cipher: Cipher | None = None,
    for_layouts: bool = False,
) -> None:
    """Overwrite the named tables with those in ``base``, deduplicated but not validated.

    If the store has the tickets layout, or ``for_layouts`` is set, tickets are written so that
    the layout can reuse the same files.
    """
    layout = TICKETS_BY_FLIGHT

    def copy_table(name: str) -> None:
        base.verify([name])
        if name == EMPLOYEES.name:
            txn.replace_employees(base.versioned_employees())
        elif name == layout.of and base.may_hold_copies(name):
            # One shuffle both deduplicates and buckets the rows, before encryption widens them.
            num_buckets = txn.parts_of(layout) or get_default_bucket_count(txn.spark)
            df = encrypt_tickets(
                base.gathered(layout, num_buckets, *TABLES[name].columns), cipher
            )
            # Empty buckets produce no files, but an empty table needs one to preserve its schema.
            share_files = (for_layouts or txn.has(layout.name)) and not base.scan(
                name
            ).isEmpty()
            txn.replace(
                name,
                df,
                buckets=num_buckets,
                arranged_as=layout.name if share_files else None,
            )
        else:
            txn.replace(
                name, encrypt_tickets(base.table(name, *TABLES[name].columns), cipher)
            )

    # Start the tables that need a shuffle first, as they take longest.
    run_concurrently(
        txn.spark,
        copy_table,
        sorted(table_names, key=lambda name: not TABLES[name].redelivered),
    )


def copy_missing_tables(
    txn: Transaction,
    base: Dataset,
    table_names: Iterable[str],
    cipher: Cipher | None = None,
    for_layouts: bool = False,
) -> None:
    """Copy from ``base`` any of the named tables that are missing from the store."""
    copy_tables(
        txn,
        base,
        [name for name in table_names if not txn.has(name)],
        cipher,
        for_layouts,
    )


def recreate_tables(
    store: Store, base: Dataset, cipher: Cipher | None = None, for_layouts: bool = False
) -> None:
    """Drop and recreate all 15 tables from ``base``, and clear the batch load history."""
    with store.change() as txn:
        for name in (*TABLES, LOAD_BATCHES, REJECTED_LINES):
            txn.drop(name)
        ensure_encryption_key(txn, cipher)
        copy_tables(txn, base, TABLES, cipher, for_layouts)


def assign_surrogate_keys(
    lines: DataFrame, max_keys: Mapping[str, int], id_span: int = 1 << 64
) -> DataFrame:
    """Return the lines for the tables in ``max_keys`` with a sequential ``new_id``.

    Keys continue from each table's current maximum, in ``line_id`` order.
    """
    lines = filter_lines_by_target(lines, (TABLES[name] for name in max_keys))
    numbered = with_row_number(lines, ["target_table"], "line_id", "new_id", id_span)
    return numbered.withColumn(
        "new_id", lookup_by_target_table(max_keys) + F.col("new_id")
    )


def append_lines(
    txn: Transaction,
    delivery: StagedDelivery,
    tables: Sequence[Table],
    rejected_keys: DataFrame,
    label: str = LOADED_LABEL,
) -> dict[str, DataFrame]:
    """Assign keys to and append the lines for ``tables`` that match no row of ``rejected_keys``.

    Batch loads skip lines already written by a stream, and vice versa. Returns the appended rows
    by table name.
    """
    valid = skewed_join(
        filter_lines_by_target(delivery.rows, tables),
        rejected_keys,
        rejected_keys.columns,
        "left_anti",
    )
    other_label = STREAMED_LABEL if label == LOADED_LABEL else LOADED_LABEL
    for name in (
        table.name for table in tables if txn.folders(table.name, other_label)
    ):
        stored = prefilter_by_key_ranges(
            get_loaded_rows(txn, name, other_label), valid, "line_id"
        )
        valid = valid.join(
            stored.withColumn("target_table", F.lit(name)), LINE, "left_anti"
        )

    numbered, observation = valid, Observation()
    if max_keys := get_max_identity_keys(
        txn, [table for table in tables if table.identity]
    ):
        row_counts = [
            F.count_if(F.col("target_table") == name).alias(name) for name in max_keys
        ]
        keyed = assign_surrogate_keys(
            valid.select(*LINE, *max_keys), max_keys, delivery.id_span
        )
        numbered = materialize(keyed.observe(observation, *row_counts))

    def append_table(table: Table) -> tuple[str, DataFrame]:
        name = table.name
        key_columns = [F.col("new_id").alias(table.key[0])] if table.identity else []
        df = filter_lines_by_target(numbered if key_columns else valid, [table]).select(
            *key_columns, f"{name}.*", *LINE
        )
        appended = txn.append(
            name, df.select(*txn.schema(name).names, *_LINEAGE_COLUMNS), label
        )
        if key_columns:
            txn.set_last_key(name, max_keys[name] + observation.get[name])
        return name, appended

    appended_by_table = dict(run_concurrently(txn.spark, append_table, tables))
    if max_keys:
        release(numbered)
    return appended_by_table


def load_batches(
    store: Store,
    lines: DataFrame,
    base: Dataset,
    targets: Iterable[str] = tuple(TABLES),
    today: date | None = SNAPSHOT_DATE,
    cipher: Cipher | None = None,
) -> None:
    """Append the valid batches in ``lines`` to ``targets``, loading parent tables first.

    One invalid line rejects its whole batch. Tables missing from the store are copied from
    ``base``. New rows, rejected lines and the batch log are committed atomically, and logged
    batches are skipped, so reruns are idempotent and keys are stable. If ``today`` is None, the
    system date is used.
    """
    tables = [TABLES[name] for name in targets]
    output_tables = {table.name for table in tables} | (
        {ROSTER_TABLE} if EMPLOYEES in tables else set()
    )
    lines = filter_lines_by_target(lines, tables)
    with store.change() as txn:
        ensure_encryption_key(txn, cipher)
        copy_missing_tables(txn, base, output_tables, cipher)
        if txn.has(LOAD_BATCHES):
            lines = _filter_unprocessed_batches(lines, txn.scan(LOAD_BATCHES))
            if lines.isEmpty():
                return
        with StagedDelivery(lines, tables, today or date.today(), cipher) as delivery:
            violations, accepted = _validate_and_load_tiers(
                txn, OverlayDataset(txn, base), delivery, tables
            )
            rejected = _build_rejected_lines(lines, union_by_name(violations))
            rejected = txn.append(
                REJECTED_LINES,
                encrypt_ticket_lines(rejected, cipher) if cipher else rejected,
            )
            txn.append(
                LOAD_BATCHES, _summarize_batches(delivery.rows, accepted, rejected)
            )
            release(*violations)


def get_loaded_rows(
    snapshot: Snapshot, table_name: str, label: str = LOADED_LABEL
) -> DataFrame:
    """Return the rows appended since the last overwrite, with ``line_id`` and ``batch_id``."""
    return snapshot.appended(
        table_name, label, extra=[LOAD_LINES_SCHEMA[c] for c in _LINEAGE_COLUMNS]
    )


def _filter_unprocessed_batches(
    lines: DataFrame, processed_batches: DataFrame
) -> DataFrame:
    """Return the lines of unprocessed batches. Raise if a processed batch's checksum differs."""
    checksums = lines.groupBy(*BATCH_KEYS).agg(F.sum(line_checksum()).alias("sent"))
    if (
        mismatch := checksums.join(processed_batches, BATCH_KEYS)
        .where(F.col("sent") != F.col("checksum"))
        .head()
    ):
        raise ValueError(
            f"batch {mismatch.batch_id} of {mismatch.target_table} was decided with other lines than it "
            "has now; send new or corrected lines under a new batch id"
        )
    return lines.join(processed_batches, BATCH_KEYS, "left_anti")


def _validate_and_load_tiers(
    txn: Transaction,
    dataset: Dataset,
    delivery: StagedDelivery,
    tables: Sequence[Table],
) -> tuple[list[DataFrame], dict[str, DataFrame]]:
    """Validate and append in dependency order. Return violations by tier and new rows by table."""
    for name, max_key in get_max_identity_keys(
        txn, [table for table in tables if table.identity]
    ).items():
        txn.set_last_key(name, max_key)
    violations, accepted = [], {}
    for tier in group_by_dependency_tier(table.name for table in tables):
        tier_violations, violation_count = materialize_and_count(
            delivery.faults(tier, dataset), F.lit(True)
        )
        violations.append(tier_violations)
        rejected_keys = tier_violations.select(*BATCH_KEYS)
        rejected_keys = (
            F.broadcast(rejected_keys)
            if can_broadcast(violation_count)
            else rejected_keys.distinct()
        )
        accepted |= append_lines(txn, delivery, tier, rejected_keys)
        # Load workers with an explicit level before enrolling the rest at the default level.
        if TABLES[ROSTER_TABLE] in tier:
            enrol(txn, dataset.scan(EMPLOYEES.name))
        elif EMPLOYEES in tier and TABLES[ROSTER_TABLE] not in tables:
            enrol(txn, accepted[EMPLOYEES.name])
    return violations, accepted


def _build_rejected_lines(lines: DataFrame, violations: DataFrame) -> DataFrame:
    """Return all lines of the rejected batches. Valid lines have an empty ``reasons`` array."""
    # A line has at most two violations per column, so the collected list stays small.
    reasons = F.sort_array(F.collect_list(F.concat_ws(": ", "column_name", "fault")))
    return (
        skewed_join(
            lines, violations.select(*BATCH_KEYS).distinct(), BATCH_KEYS, "left_semi"
        )
        .join(
            violations.groupBy("line_id").agg(reasons.alias("reasons")),
            "line_id",
            "left",
        )
        .select(
            *LINE, F.coalesce("reasons", F.array()).alias("reasons"), "field_values"
        )
    )


def _summarize_batches(
    staged: DataFrame, accepted: dict[str, DataFrame], rejected: DataFrame
) -> DataFrame:
    """Return one row per batch, with key ranges and invalid counts taken from the written rows."""
    invalid_flags = rejected.select(
        *BATCH_KEYS, (F.size("reasons") > 0).alias("invalid")
    )
    summary_inputs = [
        staged.selectExpr(*BATCH_KEYS, "checksum", "CAST(NULL AS BIGINT) AS new_id"),
        invalid_flags,
    ]
    for name, df in accepted.items():
        if TABLES[name].identity:
            assigned_keys = df.select(F.lit(name), "batch_id", *TABLES[name].key)
            summary_inputs.append(assigned_keys.toDF(*BATCH_KEYS, "new_id"))
    return (
        union_by_name(summary_inputs)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.count("checksum").alias("line_count"),
            F.count_if("invalid").alias("invalid_lines"),
            (F.count_if("invalid") == 0).alias("accepted"),
            F.min("new_id").alias("first_id"),
            F.max("new_id").alias("last_id"),
            F.sum("checksum").alias("checksum"),
        )
    )
