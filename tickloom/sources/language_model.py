"""Language model clients and batch inference over a DataFrame of prompts."""

import hashlib
import json
import os
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.defaults import CALLS_PER_COMMIT, MAX_IN_FLIGHT

Messages = Sequence[Mapping[str, str]]
# Takes a model name and chat messages. Returns the completion text, or raises on failure.
Client = Callable[[str, Messages], str]

API_KEY_ENV_VAR = "TICKLOOM_MODEL_KEY"


@dataclass(frozen=True)
class ChatCompletionsClient:
    """Calls a hosted model through the chat completions API at ``url``.

    The API key is read on the executor from the environment variable named by ``key_variable``,
    so it is never serialized into a query plan or task. It is also redacted from error messages.
    """

    url: str | None
    key_variable: str = API_KEY_ENV_VAR
    timeout: float = 60

    def __call__(self, model: str, messages: Messages) -> str:
        if not self.url:
            raise LookupError("no model endpoint is configured")
        api_key = os.environ.get(self.key_variable, "").strip()
        if not api_key or not api_key.isprintable():
            raise LookupError(f"{self.key_variable} holds no key")
        body = json.dumps({"model": model, "messages": list(messages)}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except Exception as exc:
            raise RuntimeError(str(exc).replace(api_key, "***")) from None


@dataclass(frozen=True)
class DigestClient:
    """A stub client for dry runs that returns the MD5 hash of the prompt.

    Rejects prompts longer than ``max_characters`` to mimic a hosted model's context limit.
    """

    max_characters: int

    def __call__(self, model: str, messages: Messages) -> str:
        prompt = messages[-1]["content"]
        if len(prompt) > self.max_characters:
            raise ValueError("too long")
        return hashlib.md5(prompt.encode(), usedforsecurity=False).hexdigest()


@dataclass(frozen=True)
class LanguageModel:
    """Wraps a client and model name with concurrency and batch size limits."""

    client: Client
    name: str
    max_in_flight: int = MAX_IN_FLIGHT
    calls_per_commit: int = CALLS_PER_COMMIT

    def complete(self, prompts: DataFrame, key_col: str) -> DataFrame:
        """Map ``(key_col, prompt)`` to ``(key_col, answer, error)``; failed calls set ``error``.

        The model is called every time the result is evaluated, so write it out before reading it.
        """
        result_fields = [
            StructField("answer", StringType()),
            StructField("error", StringType()),
        ]
        schema = StructType([prompts.schema[key_col], *result_fields])

        def complete_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [self._ask(prompt) for prompt in batch["prompt"].to_pylist()]
                answers = pa.array([answer for answer, _ in results], pa.string())
                errors = pa.array([error for _, error in results], pa.string())
                yield pa.record_batch(
                    [batch[key_col], answers, errors], names=schema.names
                )

        partitioned_df = prompts.repartition(self.max_in_flight, key_col).select(
            key_col, "prompt"
        )
        return partitioned_df.mapInArrow(complete_partition, schema)

    def _ask(self, prompt: str) -> tuple[str | None, str | None]:
        try:
            answer = self.client(self.name, [{"role": "user", "content": prompt}])
        except Exception as exc:
            return None, f"Error: {exc}"
        if not isinstance(answer, str):
            return None, "Error: the model returned no text"
        return answer, None
