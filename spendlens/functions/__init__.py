"""Column builders shared by all jobs: measures, scope, dates and text rules."""

from spendlens.functions.measures import safe_div, zero_div
from spendlens.functions.scope import Scope, apply_scope

__all__ = ["Scope", "apply_scope", "safe_div", "zero_div"]
