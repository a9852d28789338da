"""LLM backends. A backend is any callable that takes a model name and prompt and returns text."""

import hashlib
import json
import os
import random
import re
import sys
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError

from pyspark import cloudpickle

Backend = Callable[[str, str], str | None]

# Matches server error messages for prompts that exceed the model's context length.
_CONTEXT_LENGTH_ERROR_PATTERN = re.compile(
    rb"(?i)context[ _](length|size|window)|(prompt|input) is too long"
)


def dry_run(model_name: str, prompt: str) -> str:
    """Return a hash of the prompt, padded with whitespace as real responses often are.

    Useful for verifying that each response maps to the correct claim without paying for inference.
    """
    return f"  {model_name}:{hashlib.sha256(prompt.encode()).hexdigest()} "


@dataclass(frozen=True)
class ChatEndpoint:
    """HTTP client for a chat completions endpoint, such as one served by vLLM.

    ``key_variable`` names the environment variable that holds the API key on the executors, which
    keeps the key out of query plans and logs. Overload and network errors are retried with
    exponential backoff, honoring ``Retry-After``. Context length errors are returned as the
    response, so one oversized claim stays unscored instead of failing every batch. All other
    errors are raised. ``json_mode`` asks the server to respond with only a JSON object.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0
    retries: int = 5
    first_pause_seconds: float = 1.0
    temperature: float | None = None
    max_tokens: int | None = None
    json_mode: bool = False

    def __call__(self, model_name: str, prompt: str) -> str | None:
        for attempt in range(self.retries):
            try:
                return self._ask(model_name, prompt)
            except OSError as error:
                if not _is_transient(error):
                    raise
                backoff = (
                    self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5)
                )
                time.sleep(
                    max(
                        backoff,
                        min(_get_retry_after_seconds(error), self.timeout_seconds),
                    )
                )
        return self._ask(model_name, prompt)

    def _ask(self, model_name: str, prompt: str) -> str | None:
        headers = {"Content-Type": "application/json"}
        if self.key_variable is not None:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = {"model": model_name, "messages": [{"role": "user", "content": prompt}]}
        options = {
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
            "response_format": {"type": "json_object"} if self.json_mode else None,
        }
        body |= {name: value for name, value in options.items() if value is not None}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except HTTPError as error:
            if not _is_context_length_error(error):
                raise
            return str(error)


def _is_context_length_error(error: HTTPError) -> bool:
    if error.code == HTTPStatus.BAD_REQUEST:
        return bool(_CONTEXT_LENGTH_ERROR_PATTERN.search(error.read()))
    return error.code == HTTPStatus.REQUEST_ENTITY_TOO_LARGE


def _get_retry_after_seconds(error: OSError) -> int:
    seconds = (getattr(error, "headers", None) or {}).get("Retry-After", "")
    return int(seconds) if seconds.isdecimal() else 0


def _is_transient(error: OSError) -> bool:
    if isinstance(error, HTTPError):
        retryable_codes = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
        return (
            error.code in retryable_codes
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return True


# This module runs on executors. Pickle it by value so they do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
