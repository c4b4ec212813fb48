"""Reports on visits, patients, exams, vaccinations, finance, teleradiology and the helpdesk."""

from wardhouse.reports.estimates import (
    approx_distinct_patients,
    approx_hot_log_keys,
    approx_wait_quantiles,
)
from wardhouse.reports.exams import (
    exam_price_outliers,
    exam_revenue_rollup,
    procedures_ordered_together,
    top_requesting_doctors,
)
from wardhouse.reports.finance import monthly_cash_flow, open_payment_aging
from wardhouse.reports.helpdesk import (
    ticket_backlog_daily,
    ticket_custom_field_pivot,
    ticket_sla_report,
)
from wardhouse.reports.materials import exam_material_lots, material_lot_exposure
from wardhouse.reports.patients import (
    patient_cohort_retention,
    patient_demographics,
    patient_return_visits,
    shared_patients_between_sites,
)
from wardhouse.reports.teleradiology import (
    peer_review_sample,
    peer_review_scores,
    radiologist_production,
    report_backlog_daily,
    report_turnaround,
)
from wardhouse.reports.vaccinations import (
    vaccination_monthly_report,
    vaccination_staff_production,
    vaccine_dose_intervals,
)
from wardhouse.reports.visits import (
    room_busy_time,
    site_peak_occupancy,
    visit_stage_durations,
    visit_status_mix,
)

__all__ = [
    "approx_distinct_patients",
    "approx_hot_log_keys",
    "approx_wait_quantiles",
    "exam_material_lots",
    "exam_price_outliers",
    "exam_revenue_rollup",
    "material_lot_exposure",
    "monthly_cash_flow",
    "open_payment_aging",
    "patient_cohort_retention",
    "patient_demographics",
    "patient_return_visits",
    "peer_review_sample",
    "peer_review_scores",
    "procedures_ordered_together",
    "radiologist_production",
    "report_backlog_daily",
    "report_turnaround",
    "room_busy_time",
    "shared_patients_between_sites",
    "site_peak_occupancy",
    "ticket_backlog_daily",
    "ticket_custom_field_pivot",
    "ticket_sla_report",
    "top_requesting_doctors",
    "vaccination_monthly_report",
    "vaccination_staff_production",
    "vaccine_dose_intervals",
    "visit_stage_durations",
    "visit_status_mix",
]
