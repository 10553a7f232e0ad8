"""Management accounting on Apache Spark.

The top-level API covers the common workflow: load the books, open the ledger, evaluate measures
and publish reports. Everything else is in the subpackages.
"""

from ledgermill.model import Calendar, ConstraintViolation, Rules
from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.operators.mart.star import open_mart
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.selection import Not
from ledgermill.plans.closing import close_books
from ledgermill.plans.maintenance import apply_corrections
from ledgermill.plans.reload import full_reload
from ledgermill.plans.reporting import Months, refresh_reports
from ledgermill.session import build_session
from ledgermill.sources.store import Store

__all__ = [
    "Calendar",
    "ConstraintViolation",
    "Months",
    "Not",
    "Rules",
    "Store",
    "apply_corrections",
    "build_session",
    "close_books",
    "evaluate",
    "full_reload",
    "open_mart",
    "read_ledger",
    "refresh_reports",
]
