"""Exceptions raised when a job cannot proceed."""


class StarkeepError(Exception):
    """Base class for all starkeep errors."""


class NotInitializedError(StarkeepError):
    """An incremental job found no previous run to resume from."""


class AlreadyInitializedError(StarkeepError):
    """The target table of an initial load is not empty."""


class ChangesExpiredError(StarkeepError):
    """The change log no longer retains all changes since the last sync; run a full resync."""


class OutOfOrderError(StarkeepError):
    """The incoming changes are older than those already applied to the history."""


class RunIdConflictError(StarkeepError):
    """The run id is already logged for a different run type."""


class TooManyQuarantinedRowsError(StarkeepError):
    """A run would exceed the warehouse's limit on quarantined rows."""


class SourceUnstableError(StarkeepError):
    """The source kept changing while it was being copied."""


class SchemaMismatchError(StarkeepError):
    """A DataFrame or stored table does not match the declared schema."""
