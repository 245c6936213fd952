"""Constants shared by the operators: topic names, field sets, table limits."""

# Message log topics.
QUOTE_TOPIC = "stock-raw-data"
INDICATOR_TOPIC = "stock-indicators"
ANALYTICS_TOPIC = "stock-analytics"

# Analytics windows: tumbling, epoch-aligned, on arrival time.
WINDOW_DURATION = "10 minutes"
WINDOW_SIZE_LABEL = "10m"

# RSI: daily closes, Wilder smoothing over 14 periods.
RSI_PERIOD = 14

# Fields a quote message may carry.  avgPrice and totalVolume are result
# fields of the record class that producers sometimes echo; decoding
# tolerates and ignores them.
QUOTE_MESSAGE_FIELDS = ("symbol", "timestamp", "open", "high", "low", "close", "volume", "dataType")
QUOTE_TOLERATED_FIELDS = ("avgPrice", "totalVolume")
QUOTE_PRICE_FIELDS = ("open", "high", "low", "close")

# Fields every element of a bulk-quote response must carry.
QUOTE_ELEMENT_FIELDS = ("symbol", "timestamp", "open", "high", "low", "close", "volume")

# Response payload keys and the provider's error keys.
QUOTES_PAYLOAD_KEY = "data"
QUOTES_ERROR_KEY = "message"
RSI_PAYLOAD_KEY = "Technical Analysis: RSI"
RSI_ERROR_KEY = "Note"
DEFAULT_RESPONSE_ERROR = "Unknown error in API response"

# Column length rules of the result tables (characters).
SYMBOL_MAX_CHARS = 10
DATA_TYPE_MAX_CHARS = 20
INDICATOR_TYPE_MAX_CHARS = 20

# decimal(10,4) indicator values: magnitude must stay below 10^6.
INDICATOR_VALUE_LIMIT = 1_000_000

# Record tags.
REALTIME_TAG = "realtime"
INDICATOR_TAG = "indicator"
RSI_INDICATOR = "RSI"

# Default late-arrival threshold: one window length, in seconds.
LATE_THRESHOLD_SECONDS = 600

# Table keys.
RAW_KEY = ("symbol", "timestamp")
ANALYTICS_KEY = ("symbol", "timestamp", "window_size")
INDICATOR_KEY = ("symbol", "timestamp", "indicator_type")
WINDOW_METRICS_KEY = ("symbol", "window_start", "window_size")
