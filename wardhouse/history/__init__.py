"""Record history, reconstructed from the change log and from successive snapshots."""

from wardhouse.history.logged_changes import logged_values_as_of, visit_status_history
from wardhouse.history.report_events import (
    first_signature_as_of,
    report_signature_versions,
    visit_integration_times,
)
from wardhouse.history.snapshots import (
    exam_rebilling,
    patient_dimension_history,
    visit_snapshot_changes,
)

__all__ = [
    "exam_rebilling",
    "first_signature_as_of",
    "logged_values_as_of",
    "patient_dimension_history",
    "report_signature_versions",
    "visit_integration_times",
    "visit_snapshot_changes",
    "visit_status_history",
]
