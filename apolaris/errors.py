"""Exceptions that stop a job from publishing."""


class LoadError(ValueError):
    """The data cannot be loaded. ``table`` names the extract or table that caused the error."""

    def __init__(self, table: str, message: str):
        super().__init__(f"{table}: {message}")
        self.table = table


class EmptyExtractError(LoadError):
    """An extract that feeds a dimension has no rows."""


class MissingColumnsError(LoadError):
    """Stored extracts are missing schema ``columns`` (given as table.column), which would be read as nulls."""

    def __init__(self, columns: list[str]):
        self.columns = sorted(columns)
        tables = dict.fromkeys(column.partition(".")[0] for column in self.columns)
        super().__init__(
            ", ".join(tables), f"some files lack {', '.join(self.columns)}"
        )


class EmptyFactError(LoadError):
    """A load produced an empty fact table."""


class BadDateError(LoadError):
    """A strict load encountered an invalid date."""


class RejectedLinesError(LoadError):
    """A strict load encountered a malformed input line."""


class SavedTableError(LoadError):
    """A table that an upstream job should have saved is missing or invalid."""


class SourceChangedError(LoadError):
    """An interrupted load cannot be resumed because its completed tables no longer match the source."""


class SettingChangedError(LoadError):
    """A job was resumed with a setting that conflicts with its persisted state."""


class UnbalancedLoadError(LoadError):
    """Row count reconciliation failed: loaded and excluded rows do not add up to the rows read."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the same location first, so none of this job's writes became visible."""
