"""Transports: how a request reaches the service.

A transport is a picklable callable ``(api_name, params, fields, timeout) ->
reply body``. Scans name it by an import path (``"package.module:factory"``)
plus JSON options, so that every executor can build its own; the factory
is called with those options.
"""

from __future__ import annotations

import importlib
import json
import os
import urllib.error
import urllib.request
from http.client import HTTPException

from paged_ingest.sources.paging import TransportError


class HttpTransport:
    """JSON-over-HTTP POST of ``{api_name, token, params, fields}``.

    The token is read on the executor from the environment variable named by
    ``token_env``, so it never appears in plans, options, logs or landed data.
    There is no default URL. ``use_env_proxy`` follows the usual proxy
    environment variables when true.
    """

    def __init__(self, url: str, token_env: str, use_env_proxy: bool = True):
        if not url:
            raise ValueError("url is required")
        self.url, self.token_env, self.use_env_proxy = url, token_env, use_env_proxy

    def __call__(self, api_name, params, fields, timeout=None):
        token = os.environ.get(self.token_env)
        if not token:
            raise ValueError(f"environment variable {self.token_env} holds no token")
        payload = json.dumps({"api_name": api_name, "token": token, "params": params,
                              "fields": fields or ""}, ensure_ascii=False).encode("utf-8")
        req = urllib.request.Request(self.url, data=payload,
                                     headers={"Content-Type": "application/json"})
        handlers = [] if self.use_env_proxy else [urllib.request.ProxyHandler({})]
        opener = urllib.request.build_opener(*handlers)
        try:
            with opener.open(req, timeout=timeout) as resp:
                return resp.read()
        except urllib.error.HTTPError as e:  # a reply with an error status
            raise TransportError(str(e), e.code, e.read().decode("utf-8", errors="replace")) from None
        except (OSError, HTTPException) as e:  # a reply cut off midway is the latter
            raise TransportError(str(e)) from None


def http(url: str, token_env: str, use_env_proxy: bool = True) -> HttpTransport:
    return HttpTransport(url, token_env, use_env_proxy)


def load_transport(spec: str, options: dict | None = None):
    """Build a transport from ``"module:factory"`` and keyword options."""
    module, _, attr = spec.partition(":")
    if not module or not attr:
        raise ValueError(f"transport must look like 'module:factory', got {spec!r}")
    factory = getattr(importlib.import_module(module), attr)
    return factory(**(options or {}))
