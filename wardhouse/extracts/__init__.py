"""Build each warehouse table's rows from one extraction run, before merging with stored data.

Each `extract_*` function takes `Sources` and retains the source ids alongside the warehouse columns
for downstream reports. The functions exported here conform exactly to the table schema.
"""

from wardhouse.extracts.exams import exam_facts
from wardhouse.extracts.helpdesk import (
    helpdesk_tickets,
    ticket_custom_fields,
    typed_tickets,
)
from wardhouse.extracts.teleradiology import teleradiology_production
from wardhouse.extracts.vaccinations import vaccination_facts
from wardhouse.extracts.visits import visit_facts

__all__ = [
    "exam_facts",
    "helpdesk_tickets",
    "teleradiology_production",
    "ticket_custom_fields",
    "typed_tickets",
    "vaccination_facts",
    "visit_facts",
]
