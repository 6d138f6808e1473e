"""Interest-rate and stablecoin data jobs on PySpark."""

from tidepeg.session import build_session, configure
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.sources.inputs import Inputs

__all__ = ["Inputs", "Warehouse", "build_session", "configure"]
