"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from clickyield.functions.division import clip, filled_div, guarded_div, raw_div
from clickyield.functions.draws import keyed_uniform, pick_label
from clickyield.functions.missing import MISSING_TOKENS, missing_to_null
from clickyield.functions.money import MONEY, to_money
from clickyield.functions.timestamps import click_time, is_malformed_time

__all__ = [
    "MISSING_TOKENS",
    "MONEY",
    "click_time",
    "clip",
    "filled_div",
    "guarded_div",
    "is_malformed_time",
    "keyed_uniform",
    "missing_to_null",
    "pick_label",
    "raw_div",
    "to_money",
]
