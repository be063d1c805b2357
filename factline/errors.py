"""Errors raised by contract checks and gates."""


class ContractError(ValueError):
    """An input table does not carry the columns its contract requires."""


class GateError(ValueError):
    """A run gate refused to go on (too little input, empty output, ...)."""


class SnapshotError(ValueError):
    """A landed snapshot is missing, incomplete or cannot be landed."""
