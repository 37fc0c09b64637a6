"""Custom exceptions raised by jobs."""


class ConfigError(ValueError):
    """A setting is missing, unknown or malformed."""


class DeclarationError(ConfigError):
    """A declared schema is malformed."""


class LoadReconciliationError(RuntimeError):
    """The data written does not reconcile with the data read."""


class FitError(RuntimeError):
    """Training failed to produce a usable model."""


class StreamFinishedError(RuntimeError):
    """A streaming job was restarted after its input was marked complete."""
