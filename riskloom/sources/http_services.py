"""HTTP clients for a deployed scoring service and a hosted language model.

Each is a small closure using only the standard library, so executors need no extra dependencies.
"""

import json
import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from http.client import HTTPException

from riskloom.settings import HOSTED_LIMITS, ReviewLimits
from riskloom.vocabulary import UNKNOWN

# Sends a JSON body and returns the response status code and text.
Post = Callable[[Mapping], tuple[int, str]]

TIMEOUT_SECONDS = 10.0

_HTTP_OK = 200
_TEMPERATURE = 0.1


def json_endpoint(
    url: str, headers: Mapping[str, str] | None = None, timeout: float = TIMEOUT_SECONDS
) -> Post:
    """Return a function that posts JSON to ``url``, raising on network errors and timeouts."""
    request_headers = {"Content-Type": "application/json", **(headers or {})}

    def post(body: Mapping) -> tuple[int, str]:
        request = urllib.request.Request(
            url, json.dumps(body).encode(), request_headers
        )
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")

    return post


def service_scorer(post: Post) -> Callable[[Mapping], Mapping]:
    """Return a scorer that calls a scoring service, using defaults for missing required fields."""
    defaults = {
        "customer_id": UNKNOWN,
        "merchant_id": UNKNOWN,
        "country": "US",
        "channel": "online",
    }

    def score(row: Mapping) -> Mapping:
        payload = {name: value for name, value in row.items() if value is not None}
        if payload.get("scenario_type") == UNKNOWN:
            del payload["scenario_type"]
        if "features" in payload:
            payload["features"] = dict(payload["features"])
        status, text = post({**defaults, **payload})
        return (
            json.loads(text)
            if status == _HTTP_OK
            else {"refusal": f"HTTP {status}: {text}"}
        )

    return score


def chat_model(
    post: Post, limits: ReviewLimits = HOSTED_LIMITS
) -> Callable[[Mapping], str]:
    """Return a function that sends a queue row's evidence to a chat completions endpoint.

    If the call fails or the response is malformed, the reply is empty and the request is escalated.
    """
    model_params = {
        "model": limits.model,
        "max_tokens": limits.max_tokens,
        "temperature": _TEMPERATURE,
    }
    system_message = {"role": "system", "content": limits.system_text}

    def request_completion(row: Mapping) -> str:
        user_message = {"role": "user", "content": row["evidence"]}
        try:
            status, text = post(
                {**model_params, "messages": [system_message, user_message]}
            )
            if status == _HTTP_OK:
                return json.loads(text)["choices"][0]["message"]["content"] or ""
            error_message = f"HTTP {status}"
        except (OSError, HTTPException, ValueError, LookupError, TypeError) as error:
            error_message = repr(error)
        logging.getLogger(__name__).warning(
            "No reply for %s: %s", row["prompt_hash"], error_message
        )
        return ""

    return request_completion
