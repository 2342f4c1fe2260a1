"""A model client for any endpoint that implements the chat completions API."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class ChatClient:
    """HTTP client that posts each report to ``url``.

    The API key is read on the executor from the environment variable named by ``key_variable``, so
    it never appears in query plans, serialized tasks or logs. ``request_options`` are passed
    through to every request, e.g. ``{"max_tokens": 500}`` to cap reply length and cost.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    request_options: Mapping[str, object] = field(default_factory=dict)

    @property
    def provider(self) -> str:
        """The host and model, as they appear in the reply log."""
        return f"{urlsplit(self.url).hostname}/{self.model}"

    def connect(self) -> "ChatClient":
        """Act as the client factory, failing on a missing key before any report is processed."""
        if self.key_variable and self.key_variable not in os.environ:
            raise RuntimeError(f"{self.key_variable} is not set on the executors")
        return self

    def complete(self, instructions: str, text: str) -> str:
        """Return the model's raw reply to ``text``."""
        content_by_role = {"system": instructions, "user": text}
        messages = [
            {"role": role, "content": content}
            for role, content in content_by_role.items()
        ]
        body = json.dumps(
            {**self.request_options, "model": self.model, "messages": messages}
        )
        request = Request(self.url, body.encode(), {"Content-Type": "application/json"})
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
