"""Court-docket loading and analytics on Apache Spark."""

from docketmill.operators.slicing import CaseSlice
from docketmill.runtime import build_session
from docketmill.sources.store import Store

__all__ = ["CaseSlice", "Store", "build_session"]
__version__ = "0.1.0"
