"""Default settings, which can be overridden through function parameters."""

# Coins shown on the dashboard's headline tiles, mapped to their display labels.
TRACKED_COINS = {"BITCOIN": "Bitcoin", "ETHEREUM": "Ethereum", "SOLANA": "Solana"}
# The benchmark coin for comparisons, also quoted in the template answer.
BASE_SYMBOL = "BITCOIN"

# Price feed settings.
FEED_LABEL = "price_api"
CURRENCY = "usd"
POLL_SECONDS = 15
REQUEST_TIMEOUT_SECONDS = 10

# External services: maximum concurrent calls, and number of calls between result commits.
MAX_IN_FLIGHT = 8
CALLS_PER_COMMIT = 10_000

# Streaming settings.
WINDOW_SECONDS = 30
WATERMARK_SECONDS = 60
COMMIT_INTERVAL = "1 minute"

# Dashboard settings.
RECENT_TICKS = 200
INDICATOR_LENGTH = 5
