"""HTTP client for an LLM chat completions endpoint."""

import json
import os
import sys
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MODEL_CONF_PREFIX = "spark.tablevet.model."
_TOO_MANY_REQUESTS, _SERVER_ERROR = 429, 500


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for ``model`` at ``url``. Requests include table digests with sample values.

    The API key is read on the executor from the environment variable named by ``key_variable``, so
    it never appears in a query plan, serialized task or log.
    """

    url: str
    model: str
    key_variable: str = "TABLEVET_MODEL_KEY"
    timeout_seconds: float = 120
    retries: int = 2
    pause_seconds: float = 2

    def __call__(self, system_prompt: str, question: str) -> str:
        for attempt in range(self.retries):
            try:
                return self._post(system_prompt, question)
            except OSError as error:
                status = (
                    error.code
                    if isinstance(error, urllib.error.HTTPError)
                    else _SERVER_ERROR
                )
                if status != _TOO_MANY_REQUESTS and status < _SERVER_ERROR:
                    raise
                time.sleep(self.pause_seconds * 2**attempt)
        return self._post(system_prompt, question)

    def _post(self, system_prompt: str, question: str) -> str:
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": question},
        ]
        body = json.dumps({"model": self.model, "temperature": 0, "messages": messages})
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        request = urllib.request.Request(self.url, body.encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_configured_model(spark: SparkSession) -> ChatEndpoint | None:
    """The endpoint named by ``spark.tablevet.model.url`` and ``.name``; None if there is none."""
    url = spark.conf.get(f"{_MODEL_CONF_PREFIX}url", None)
    return (
        ChatEndpoint(url, spark.conf.get(f"{_MODEL_CONF_PREFIX}name")) if url else None
    )
