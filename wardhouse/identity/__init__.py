"""Entity resolution for patients and doctors that have different ids across source databases."""

from wardhouse.identity.doctors import doctor_directory, referral_network_rank
from wardhouse.identity.linkage import (
    link_partner_patients,
    probabilistic_patient_linkage,
)
from wardhouse.identity.patients import patient_identity_clusters, similar_patient_names

__all__ = [
    "doctor_directory",
    "link_partner_patients",
    "patient_identity_clusters",
    "probabilistic_patient_linkage",
    "referral_network_rank",
    "similar_patient_names",
]
