"""The tick schema and the column groups that jobs use as keys."""

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The ten tick fields, in file order. All are nullable because permissive loads keep malformed rows.
TICK_SCHEMA = StructType(
    [
        StructField("comm", StringType()),
        StructField("contract_type", StringType()),
        StructField("mth_code", StringType()),
        StructField("contract_year", IntegerType()),
        StructField("strike", FloatType()),
        StructField("trade_date", DateType()),
        StructField("log_time", IntegerType()),
        StructField("price", FloatType()),
        StructField("msg_code", StringType()),
        StructField("volume", IntegerType()),
    ]
)
TICK_COLUMNS = tuple(TICK_SCHEMA.names)

# Names of the same ten fields in a tick file's CSV header.
HEADER_NAMES = (
    "Comm",
    "Contract_Type",
    "Mth_Code",
    "Year",
    "Strike",
    "Trade_Date",
    "Log_Time",
    "Price",
    "Msg_Code",
    "Volume",
)

REQUIRED_COLUMNS = tuple(name for name in TICK_COLUMNS if name != "msg_code")
SORT_KEY = ("trade_date", "comm", "contract_type")

DELIVERY_MONTH = ("comm", "mth_code", "contract_year")
CONTRACT = ("comm", "contract_type", "mth_code", "contract_year", "strike")
CONTRACT_DAY = (*CONTRACT, "trade_date")

# Valid values for msg_code, contract_type and mth_code (January to December).
TRADE, BID, ASK = "T", "B", "A"
FUTURE, CALL, PUT = "F", "C", "P"
MONTH_CODES = tuple("FGHJKMNQUVXZ")
