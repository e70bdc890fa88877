"""Tests for request resolution, PII erasure and orphan quarantine. All personal data is fake."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerotally import Extract, Store
from aerotally.plans.fleet.status import open_request_counts
from aerotally.plans.layouts.copies import layout_tickets_by_flight
from aerotally.plans.loading.batches import load_service_requests
from aerotally.plans.loading.tables import replace_table
from aerotally.plans.maintenance.costs import repair_costs
from aerotally.plans.maintenance.resolutions import (
    UNMATCHED_RESOLUTIONS,
    resolve_service_requests,
)
from aerotally.plans.privacy.retention import erase_expired_personal_data
from aerotally.plans.quality.orphans import (
    get_quarantine_table_name,
    quarantine_orphans,
)
from aerotally.plans.sales.revenue import flight_revenue
from aerotally.sources.dataset import OverlayDataset
from aerotally.sources.store import IncompletePurgeError
from tests.compare import collect_sorted_rows
from tests.extracts import KEY, make_load_lines, rows, write_extract
from tests.failures import stopped_after_writing


def test_resolution_closes_request_and_updates_repair_costs(
    spark, tmp_path, store_root
):
    extract = write_extract(
        tmp_path / "in",
        planes=rows("registration_number", ("N1",)),
        service_requests=rows(
            "service_request_number resolution_dt", (1, None), (2, "2024-01-05")
        ),
        part_orders=rows(
            "order_id service_request total_price",
            (1, 1, "5"),
            (2, 2, "7"),
            (3, 3, "9"),
        ),
        load_lines=make_load_lines(
            ("service_requests", ["N1", "1", "1", "Loose latch"])
        ),
    )
    load_service_requests(spark, extract, store_root=store_root)
    may, june = date(2024, 5, 1), date(2024, 6, 2)
    updates = [(1, may), (1, june), (2, None), (3, may), (3, may), (99, may)]
    updates = spark.createDataFrame(
        updates, "service_request_number long, resolution_dt date"
    )

    def apply_resolutions(deliveries):
        options = {
            "resolutions": updates,
            "store_root": store_root,
            "deliveries": deliveries,
        }
        return [
            (row[0], *row[6:])
            for row in collect_sorted_rows(
                resolve_service_requests(spark, extract, **options)
            )
        ]

    with stopped_after_writing("service_requests"):
        apply_resolutions(1)
    assert apply_resolutions(3) == [
        (1, june, True, 0, 0),
        (2, date(2024, 1, 5), False, 7, 7),
        (3, may, True, 0, 9),
    ]
    store = Store(spark, store_root)
    assert collect_sorted_rows(store.scan(UNMATCHED_RESOLUTIONS)) == [(99, may)]
    merged = OverlayDataset(store, Extract(spark, extract))
    assert collect_sorted_rows(repair_costs(spark, merged)) == [("N1", 16)]
    assert collect_sorted_rows(open_request_counts(spark, merged)) == [("N1", 0)]
    apply_resolutions(1)
    assert Store(spark, store_root).version == store.version


@pytest.fixture
def travellers(tmp_path):
    """Write an extract where only ticket 1 and account 1 (last name Olde) are due for erasure."""
    return write_extract(
        tmp_path / "in",
        flights=rows(
            "flight_number arrival_dt_tm",
            (1, "2023-06-01 11:59"),
            (2, "2023-06-01 12:00"),
        ),
        customer_accounts=rows(
            "customer_id l_name", (1, "Olde"), (2, "Vane"), (3, "Vane")
        ),
        reservations=rows("reservation_id customer", (1, 1), (2, 2), (3, 3)),
        tickets=rows(
            "ticket_number flight reservation l_name",
            *[(1, 1, 1, "Olde")] * 2,
            (2, 2, 2, "Vane"),
            (3, 99, None, "Vane"),
        ),
    )


@pytest.mark.parametrize("key", [None, KEY])
def test_erasure_removes_expired_pii_from_all_parquet_files(
    spark, travellers, store_root, key
):
    options = {"store_root": store_root, "key": key}
    for table in ("tickets", "customer_accounts"):
        replace_table(spark, travellers, table=table, **options)
    layout_tickets_by_flight(spark, travellers, **options)
    with stopped_after_writing("customer_accounts"):
        erase_expired_personal_data(spark, travellers, **options)
    for _ in range(2):
        result_df = erase_expired_personal_data(spark, travellers, **options)
        assert result_df.count() == 6
        expired_df = result_df.where("expired").select(
            "row_key", "l_name", "birth_dt", "email"
        )
        assert collect_sorted_rows(expired_df) == [
            (1, "ERASED", None, "1@erased.invalid"),
            (1, "ERASED", date(1900, 1, 1), None),
        ]
    for path in Path(store_root).rglob("*.parquet"):
        assert "Olde" not in str(pq.read_table(path).to_pylist())


def test_erasure_reports_unpurged_versions_of_prior_run(
    spark, travellers, store_root, monkeypatch
):
    replace_table(spark, travellers, table="tickets", store_root=store_root)
    prior_run_folders = Store(spark, store_root).folders("tickets")
    monkeypatch.setattr("aerotally.sources.store._made_in_this_run", {})
    with pytest.raises(IncompletePurgeError) as exc_info:
        erase_expired_personal_data(spark, travellers, store_root=store_root)
    assert exc_info.value.folders == prior_run_folders
    assert Store(spark, store_root).scan("tickets").where("l_name = 'Olde'").isEmpty()


def test_quarantine_cascades_to_child_rows_and_leaves_no_orphans(
    spark, tmp_path, store_root
):
    extract = write_extract(
        tmp_path / "in",
        airports=rows("iata_code", ("AAA",), ("BBB",)),
        planes=rows("registration_number", ("N1",)),
        flights=rows("flight_number plane", (1, "N1"), (2, "GHOST")),
        tickets=rows(
            "ticket_number flight reservation", (1, 1, None), (2, 2, 5), (2, 2, 5)
        ),
    )
    expected_orphans = [
        ("flights", "2", "plane", "GHOST", "absent"),
        ("tickets", "2", "flight", "2", "quarantined"),
        ("tickets", "2", "reservation", "5", "absent"),
    ]
    with stopped_after_writing("flights"):
        quarantine_orphans(spark, extract, store_root=store_root)
    assert Store(spark, store_root).names() == []
    for source in (extract, store_root):
        assert (
            collect_sorted_rows(
                quarantine_orphans(spark, source, store_root=store_root)
            )
            == expected_orphans
        )
    assert (
        Store(spark, store_root)
        .scan(get_quarantine_table_name("tickets"))
        .head()
        .l_name
        == "Vane"
    )
    assert collect_sorted_rows(
        flight_revenue(spark, store_root).select("flight_number", "revenue")
    ) == [(1, 1)]
    assert quarantine_orphans(spark, store_root).isEmpty()
