"""CLI option definitions. An option has the same meaning in every command that accepts it."""

import json
from datetime import datetime
from typing import Any

from tickloom import defaults
from tickloom.jobs.maintenance import ROWS_PER_FILE
from tickloom.plans.catalog import all_queries
from tickloom.sources.language_model import API_KEY_ENV_VAR
from tickloom.sources.topics import EARLIEST, LATEST, open_topic
from tickloom.streaming.prices import COMPACT_EVERY


class UsageError(Exception):
    """Raised when the options parse correctly but the job cannot run with them."""


def positive_integer(text: str) -> int:
    """Parse an option value as a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def _positive_int_option(default: int | None, help_text: str) -> dict[str, Any]:
    return {
        "type": positive_integer,
        "default": default,
        "help": f"{help_text} (%(default)s)",
    }


TABLE_OPTIONS = {
    "table": "the job's main table",
    "target": "the table to write",
    "ledger": "where the job keeps what its next run needs to know",
    "archive": "the hourly summaries of expired ticks",
    "requests": "the polls to send",
    "responses": "the feed's responses",
    "quarantine": "where faulty rows go",
    "report": "where the counts per batch go",
    "watchlists": "the users' watchlists",
    "questions": "the users' questions",
    "answers": "where the answers go",
    "cache": "where the model's answers are kept by prompt",
    "output": "write the result there instead of printing it",
}
# Accepted by every command.
STORAGE_OPTIONS = {
    "format": {
        "default": "parquet",
        "help": "the format of catalog tables, such as iceberg",
    },
    "warehouse": {
        "metavar": "FOLDER",
        "help": "the warehouse of a catalog called `lake`",
    },
    "endpoint": {
        "help": "an S3-compatible store; credentials come from the environment"
    },
    "region": {"help": "the region of the object store"},
    "session-catalog": {
        "metavar": "TYPE",
        "help": "such as hive, to hold Iceberg tables as well",
    },
}
_STREAM_OPTIONS = {
    "topic": {"type": open_topic, "help": "the topic of tick messages"},
    "checkpoint": {
        "metavar": "FOLDER",
        "help": "where the stream records its progress",
    },
    "trigger": {
        "default": defaults.COMMIT_INTERVAL,
        "help": "time between batches (%(default)s)",
    },
    "once": {"action": "store_true", "help": "work off what has arrived, then stop"},
    "start": {
        "choices": (LATEST, EARLIEST),
        "default": LATEST,
        "help": "for a new checkpoint",
    },
    "distinct-within": {
        "metavar": "HORIZON",
        "help": "drop copies; keep, say, '2 days' in state",
    },
    "by-day": {
        "action": "store_true",
        "help": "partition a new table by the ticks' day",
    },
    "compact-every": _positive_int_option(
        COMPACT_EVERY, "batches between two compactions"
    ),
    "window": _positive_int_option(defaults.WINDOW_SECONDS, "seconds per window"),
    "slide": _positive_int_option(None, "seconds from one window's start to the next"),
    "delay": {
        "type": int,
        "default": defaults.WATERMARK_SECONDS,
        "help": "seconds of lateness",
    },
    "final": {
        "action": "store_true",
        "help": "store each window once, when it has closed",
    },
    "inbox": {"metavar": "FOLDER", "help": "a folder that Parquet files arrive in"},
}
_SERVICE_OPTIONS = {
    "url": {"help": "the address of the price feed"},
    "coins": {
        "nargs": "+",
        "default": [symbol.lower() for symbol in defaults.TRACKED_COINS],
    },
    "timeout": {
        "type": float,
        "default": defaults.REQUEST_TIMEOUT_SECONDS,
        "metavar": "SECONDS",
    },
    "pause": {
        "type": float,
        "default": defaults.POLL_SECONDS,
        "help": "seconds; 0 for no pacing",
    },
    "source": {"default": defaults.FEED_LABEL, "help": "the feed label on every tick"},
    "max-in-flight": _positive_int_option(
        defaults.MAX_IN_FLIGHT, "the number of calls open at once"
    ),
    "question": {"metavar": "TEXT"},
    "model-url": {"help": "a chat-completions endpoint"},
    "model": {"default": "default", "help": "the name of the model"},
    "key-variable": {
        "default": API_KEY_ENV_VAR,
        "help": "the executors' variable with the key",
    },
}
_BATCH_OPTIONS = {
    "limit": _positive_int_option(defaults.RECENT_TICKS, "the newest ticks to use"),
    "length": _positive_int_option(defaults.INDICATOR_LENGTH, "ticks per indicator"),
    "max-rows": {
        "type": positive_integer,
        "help": "print only so many rows, instead of all",
    },
    "distinct": {
        "action": "store_true",
        "help": "leave out copies of stored ticks too",
    },
    "rows-per-file": _positive_int_option(ROWS_PER_FILE, "the most rows in a file"),
    "before": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "UTC if without a zone",
    },
    "statement": {"metavar": "SQL"},
    "parameters": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "values for :name or ? markers",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "data": {
        "metavar": "FOLDER",
        "help": "a folder with the six tables as NAME.parquet",
    },
}

OPTIONS = {
    **{
        name: {"metavar": "TABLE", "help": text} for name, text in TABLE_OPTIONS.items()
    },
    **STORAGE_OPTIONS,
    **_STREAM_OPTIONS,
    **_SERVICE_OPTIONS,
    **_BATCH_OPTIONS,
}
