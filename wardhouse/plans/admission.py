"""Manifest validation that blocks incomplete source deliveries from loading into the warehouse."""

from collections.abc import Callable, Mapping

from wardhouse.defaults import (
    HELPDESK_SOURCE,
    LEDGER_SOURCE,
    TELERADIOLOGY_SOURCE,
    VACCINATION_SOURCE,
)
from wardhouse.sources import Sources
from wardhouse.sources.deliveries import VerificationResult, verify_run
from wardhouse.warehouse import tables

# The source system for each table that is not loaded per site.
SOURCE_BY_TABLE = {
    tables.LEDGER.name: LEDGER_SOURCE,
    tables.VACCINATIONS.name: VACCINATION_SOURCE,
    tables.TELERADIOLOGY.name: TELERADIOLOGY_SOURCE,
    tables.TICKETS.name: HELPDESK_SOURCE,
    tables.CUSTOM_FIELDS.name: HELPDESK_SOURCE,
}

# Takes a run and a source, and returns whether that run may be loaded.
AdmissionCheck = Callable[[int, str], bool]


class IncompleteLandingError(RuntimeError):
    """Raised when the source runs in `refused` fail validation. Their existing rows are unchanged."""

    def __init__(self, refused: Mapping[tuple[int, str], VerificationResult]):
        self.refused = refused
        super().__init__(
            "; ".join(
                f"run {run} of {source} is {state}: {', '.join(gaps)}"
                for (run, source), (state, gaps) in refused.items()
            )
        )


def admit_all(run: int, source: str) -> bool:
    return True


class ManifestValidator:
    """Accepts a source's run if it matches its manifest or the source is in `sources.tolerated`.

    Each (run, source) pair is validated on first use and the result is cached. Exiting the `with`
    block raises `IncompleteLandingError` if any pair was rejected.
    """

    def __init__(self, sources: Sources):
        self._sources = sources
        self._verdicts: dict[tuple[int, str], VerificationResult] = {}

    def admits(self, run: int, source: str) -> bool:
        sources = self._sources
        if source in sources.tolerated:
            return True
        if (run, source) not in self._verdicts:
            self._verdicts[run, source] = verify_run(
                sources.spark, sources.deliveries(), run, source
            )
        return self._verdicts[run, source].state == "complete"

    def __enter__(self) -> AdmissionCheck:
        return self.admits

    def __exit__(self, exc_type: type | None, *_) -> None:
        refused = {
            key: result for key, result in sorted(self._verdicts.items()) if result.gaps
        }
        if refused and exc_type is None:
            raise IncompleteLandingError(refused)
