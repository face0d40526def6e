"""Errors raised by the review-analytics jobs."""


class RevlensError(Exception):
    """Base class of the library's errors."""


class StageNotFoundError(RevlensError):
    """No input stage exists at any of the given locations."""


class EmptyInputError(RevlensError):
    """A job's input produced no rows, so nothing downstream is written."""


class ConstraintViolationError(RevlensError):
    """A load breaks a warehouse rule; nothing was published."""

    def __init__(self, message: str, violations=None):
        super().__init__(message)
        self.violations = violations
