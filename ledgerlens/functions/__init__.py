"""Column expressions: text normalisation, typed parsing, seeded draws, status ranks."""
from ledgerlens.functions.random import uniform
from ledgerlens.functions.status import status_priority

__all__ = [
    "status_priority",
    "uniform",
]
