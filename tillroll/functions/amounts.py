"""Money arithmetic as Spark column expressions (all JVM-side)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_amount(price: Column, quantity: Column) -> Column:
    """Unit price times quantity as an exact 64-bit integer.

    Both inputs are 32-bit, so their product always fits in a long; NULL in
    either gives NULL.
    """
    return price.cast("long") * quantity.cast("long")


def widen_amount(amount: Column) -> Column:
    """The integer sale amount read back as a double, as the currency stage sees it."""
    return amount.cast("double")


def amount_usd(amount: Column, rate: Column) -> Column:
    """Local amount to US dollars.

    The rate is local units per one dollar, so the amount is divided by it,
    in double precision from the exact value of the stored float, and
    rounded half away from zero to cents. A zero or NULL rate gives NULL
    instead of an error.
    """
    return F.round(F.try_divide(amount.cast("double"), rate.cast("double")), 2)
