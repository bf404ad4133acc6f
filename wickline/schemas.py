"""Column names and schemas shared by all jobs."""

SYMBOL = "stock_symbol"
TIME = "local_time"
DAY = "day"

# Arrival order of candles. Any sortable type is supported: stored history uses a number, and
# decoded messages use a struct of the ARRIVAL_ORDER columns.
SEQ = "seq"

KEY = (SYMBOL, TIME)
PRICES = ("open", "high", "low", "close")
VALUES = (*PRICES, "volume")
CANDLE_COLUMNS = (*KEY, *VALUES)

MESSAGE_ID = ("topic", "msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *MESSAGE_ID)

BUY, SELL, HOLD = "BUY", "SELL", "HOLD"

KEY_SCHEMA = "stock_symbol string, local_time timestamp_ntz"
VALUES_SCHEMA = "open double, high double, low double, close double, volume double"
CANDLE_SCHEMA = f"{KEY_SCHEMA}, {VALUES_SCHEMA}"
HISTORY_SCHEMA = (
    f"stock_symbol string, epoch bigint, local_time timestamp_ntz, {VALUES_SCHEMA}"
)

MESSAGE_ID_SCHEMA = "topic string, msg_partition int, msg_offset bigint"
MESSAGE_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, msg_time timestamp, msg_key binary, msg_value binary"
)
ARRIVAL_TYPE = (
    "struct<msg_time: timestamp, topic: string, msg_partition: int, msg_offset: bigint>"
)

RESPONSE_SCHEMA = (
    "response_id bigint, stock_symbol string, resolution string, from_epoch bigint, "
    "to_epoch bigint, status_code int, body string"
)
