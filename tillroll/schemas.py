"""Table layouts of the sales pipeline, as Spark DDL strings and column lists.

The delimited zones are read by position, so the column order here is part of
the file format and must not change.
"""

from pyspark.sql.types import StructType

# Landing feed: one delivered sale record.
LANDING_DDL = (
    "Sale_ID string, Product_ID string, Quantity_Sold int, Vendor_ID string, "
    "Sale_Date timestamp, Sale_Amount double, Sale_Currency string"
)
LANDING_COLUMNS = [
    "Sale_ID", "Product_ID", "Quantity_Sold", "Vendor_ID",
    "Sale_Date", "Sale_Amount", "Sale_Currency",
]

# Hold snapshot: an incomplete sale and why it is held.
HOLD_DDL = LANDING_DDL + ", Hold_Reason string"
HOLD_COLUMNS = LANDING_COLUMNS + ["Hold_Reason"]

# Product catalog (headered file).
PRODUCT_DDL = (
    "Product_ID string, Product_Name string, Product_Price int, "
    "Product_Price_Currency string, Product_updated_date timestamp"
)
PRODUCT_COLUMNS = [
    "Product_ID", "Product_Name", "Product_Price",
    "Product_Price_Currency", "Product_updated_date",
]

# Vendor master (headerless file).
VENDOR_DDL = (
    "Vendor_ID string, Vendor_Name string, Vendor_Add_Street string, "
    "Vendor_Add_City string, Vendor_Add_State string, Vendor_Add_Country string, "
    "Vendor_Add_Zip string, Vendor_Updated_Date timestamp"
)

# Exchange rates (headerless file): local units per one US dollar.
RATE_DDL = (
    "Currency string, Currency_Code string, Exchange_Rate float, "
    "Currency_Updated_Date timestamp"
)
RATE_COLUMNS = ["Currency", "Currency_Code", "Exchange_Rate", "Currency_Updated_Date"]

# Priced sales: valid sales with the product name and price x quantity.
PRICED_COLUMNS = [
    "Sale_ID", "Product_ID", "Product_Name", "Quantity_Sold", "Vendor_ID",
    "Sale_Date", "Sale_Amount", "Sale_Currency",
]

# The published report: priced sales with the vendor name and US-dollar amount.
REPORT_COLUMNS = PRICED_COLUMNS + ["Vendor_Name", "Amount_USD"]

# Day partition column of every zone.
DAY = "Batch_Date"

# Hold reason labels: the first missing field wins.
QTY_MISSING = "Qty_Sold Missing"
VENDOR_MISSING = "Vendor_ID Missing"

# Header line of a landing file.
LANDING_HEADER = "|".join(LANDING_COLUMNS)


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType (all columns nullable)."""
    return StructType.fromDDL(ddl)


def with_day(ddl: str) -> str:
    """The DDL of a zone whose rows also carry their batch day."""
    return ddl + f", {DAY} date"
