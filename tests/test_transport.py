"""The HTTP transport with a scripted opener; no port is opened. The token is made up."""

import io
import json
import urllib.request
from http.client import IncompleteRead

import pytest

from paged_ingest.sources.paging import TransportError, parse_body
from paged_ingest.sources.transport import http


class Opener:
    """Answers with the scripted reply, or raises it."""

    def __init__(self, reply):
        self.reply, self.sent = reply, []

    def open(self, request, timeout=None):
        self.sent.append(json.loads(request.data))
        if isinstance(self.reply, Exception):
            raise self.reply
        return io.BytesIO(self.reply)


@pytest.fixture
def send(monkeypatch):
    monkeypatch.setenv("MADE_UP_TOKEN", "not-a-real-token")

    def run(reply):
        opener = Opener(reply)
        monkeypatch.setattr(urllib.request, "build_opener", lambda *_: opener)
        return http("http://service.invalid", "MADE_UP_TOKEN")("daily", {"a": 1}, "x,y", 5), opener.sent
    return run


def test_request_carries_name_token_parameters_and_fields(send):
    body, sent = send(b'{"code": 0}')
    assert body == b'{"code": 0}'
    assert sent == [{"api_name": "daily", "token": "not-a-real-token", "params": {"a": 1}, "fields": "x,y"}]


@pytest.mark.parametrize("failure", [TimeoutError("slow"), ConnectionResetError("reset"), IncompleteRead(b"{", 9)])
def test_broken_replies_can_be_retried_and_hide_the_token(send, failure):
    with pytest.raises(TransportError) as caught:
        send(failure)
    assert "not-a-real-token" not in str(caught.value)


def test_bytes_that_are_not_text_can_be_retried():
    with pytest.raises(TransportError):
        parse_body(b'{"code": \xff\xfe}')
