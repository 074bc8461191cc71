"""Event constants and predicates. Actions are matched exactly: "Click" and "click " do not count as clicks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE

# An inactivity gap longer than this ends a session or a visit.
SESSION_GAP = 30 * MINUTE

HOME_PAGE = "/"
CART_PAGE = "/cart"
CHECKOUT_PAGE = "/checkout"
ITEM_PREFIX = "/item/"


def is_action(action: str) -> Column:
    return F.col("action") == action


def is_click() -> Column:
    return is_action("click")


def is_item_page() -> Column:
    return F.col("page").startswith(ITEM_PREFIX)
