"""Streaming jobs that update tables incrementally from landed files, instead of by full reloads.

Each job processes the files landed since its last call, stops, and returns the stored table. State
is kept in the tables and there is no event-time watermark, so late rows are never dropped.
"""

from wardhouse.streaming.change_log import stream_edit_sessions, stream_log_activity
from wardhouse.streaming.loads import (
    stream_ledger_upserts,
    stream_site_visit_loads,
    stream_ticket_pages,
)
from wardhouse.streaming.signatures import (
    stream_report_milestones,
    stream_signature_matching,
)

__all__ = [
    "stream_edit_sessions",
    "stream_ledger_upserts",
    "stream_log_activity",
    "stream_report_milestones",
    "stream_signature_matching",
    "stream_site_visit_loads",
    "stream_ticket_pages",
]
