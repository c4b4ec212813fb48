"""Business defaults. Jobs accept these as arguments, so each can be overridden."""

from datetime import date, datetime

# Extraction runs: the current snapshot that reports read, and the previous one for comparison.
CURRENT_RUN = 2
PREVIOUS_RUN = 1
CURRENT_RUN_DATE = date(2023, 4, 1)
PREVIOUS_RUN_TIME = datetime(2022, 7, 1)
RUN_DATES = {PREVIOUS_RUN: PREVIOUS_RUN_TIME.date(), CURRENT_RUN: CURRENT_RUN_DATE}

# Source databases that each feed a dedicated warehouse table.
LEDGER_SOURCE = "A"
VACCINATION_SOURCE = "I"
TELERADIOLOGY_SOURCE = "T"

# Source names of the helpdesk service and the site registry in a landing.
HELPDESK_SOURCE = "helpdesk"
SITE_REGISTRY_SOURCE = "sites"

# The vaccination clinic's company id in its source database. It is not a warehouse site id.
VACCINATION_COMPANY = 21

# Inclusive visit date range for teleradiology reports. Scheduled refreshes are open-ended.
PRODUCTION_START = date(2019, 1, 1)
PRODUCTION_END = date(2022, 12, 31)
OPEN_END_DATE = date.max

# As-of date for balance aging and patient ages.
CLOSING_DATE = date(2022, 12, 31)

# The birth date that reception enters when the real one is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Models train on data before this date and score later data.
TRAINING_CUTOFF = date(2022, 7, 1)

# The first day of the demand forecast.
FORECAST_START = date(2023, 1, 2)
