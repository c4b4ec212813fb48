"""Load jobs, each combining an extract with a load strategy and a warehouse table.

Each table has a `Loader`, and `refresh.refresh_warehouse`, the scheduler entry point, runs them
all. The functions exported here process a landing folder and return the result. If no warehouse is
given, they load into a temporary one that exists for the lifetime of the application.
"""

from wardhouse.plans.export import pseudonymized_exam_export
from wardhouse.plans.helpdesk import (
    load_helpdesk_tickets,
    load_ticket_custom_fields,
    paged_ticket_scan,
    ticket_rejects,
)
from wardhouse.plans.ledger import (
    ledger_slice,
    load_payment_ledger,
    sorted_ledger_export,
)
from wardhouse.plans.teleradiology import (
    append_change_log,
    load_teleradiology_production,
)
from wardhouse.plans.vaccinations import load_vaccinations

__all__ = [
    "append_change_log",
    "ledger_slice",
    "load_helpdesk_tickets",
    "load_payment_ledger",
    "load_teleradiology_production",
    "load_ticket_custom_fields",
    "load_vaccinations",
    "paged_ticket_scan",
    "pseudonymized_exam_export",
    "sorted_ledger_export",
    "ticket_rejects",
]
