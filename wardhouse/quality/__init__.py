"""Data quality checks for dropped, stale or corrupted warehouse rows and invalid source data."""

from wardhouse.quality.completeness import (
    exams_without_loaded_visit,
    extract_row_counts,
    teleradiology_site_reconciliation,
)
from wardhouse.quality.ledger import duplicate_payments, warehouse_ledger_drift
from wardhouse.quality.orphans import orphan_reference_report
from wardhouse.quality.sites import (
    extract_shrinkage,
    visit_load_funnel,
    warehouse_visit_drift,
)
from wardhouse.quality.visit_times import (
    corrected_booking_times,
    milestone_order_violations,
)

__all__ = [
    "corrected_booking_times",
    "duplicate_payments",
    "exams_without_loaded_visit",
    "extract_row_counts",
    "extract_shrinkage",
    "milestone_order_violations",
    "orphan_reference_report",
    "teleradiology_site_reconciliation",
    "visit_load_funnel",
    "warehouse_ledger_drift",
    "warehouse_visit_drift",
]
