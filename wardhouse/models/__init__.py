"""Predictions, forecasts, segments and alerts. Each model is trained on Spark using all its rows."""

from wardhouse.models.anomalies import (
    detect_partner_volume_anomalies,
    detect_site_volume_anomalies,
)
from wardhouse.models.cancellations import predict_cancellations
from wardhouse.models.demand import forecast_site_demand
from wardhouse.models.segments import segment_patients
from wardhouse.models.ticket_categories import classify_tickets
from wardhouse.models.turnaround import predict_report_turnaround

__all__ = [
    "classify_tickets",
    "detect_partner_volume_anomalies",
    "detect_site_volume_anomalies",
    "forecast_site_demand",
    "predict_cancellations",
    "predict_report_turnaround",
    "segment_patients",
]
