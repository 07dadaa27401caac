"""Test page fetching. All URLs, tokens and service responses are fake."""

import io
from urllib.error import HTTPError

import pytest

from gearlake.sources import service
from tests.support import assert_rows_equal, create_df

URL = "https://service.invalid/page"


class FakeResponse(io.BytesIO):
    status = 200


def make_http_error(status):
    return HTTPError(URL, status, "refused", None, None)


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        ([TimeoutError(), make_http_error(503), FakeResponse(b"[]")], (200, b"[]")),
        ([make_http_error(401)], (401, None)),
        ([make_http_error(429)] * 3, (429, None)),
        ([ConnectionResetError()] * 3, (None, None)),
    ],
)
def test_only_transient_errors_are_retried(monkeypatch, answers, expected):
    remaining = iter(answers)

    def fake_urlopen(url, timeout):
        outcome = next(remaining)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    monkeypatch.setattr(service, "PAUSE_SECONDS", (0, 0, 0))
    assert service.fetch_page(URL) == expected
    assert not list(remaining)


def test_each_page_is_fetched_once_and_its_url_is_not_stored(spark, tmp_path):
    page = tmp_path / "made-up-token.json"
    page.write_text('[{"marca": "Ômega"}]', "utf-8")
    urls = create_df(
        spark,
        zip([page.as_uri(), page.as_uri(), "data:,[]", " ", None]),
        "value string",
    )
    responses = service.fetch_responses(urls, connections=2)
    page.write_text("changed since")
    assert responses.columns == ["response_id", "fetched_at", "http_status", "body"]
    assert_rows_equal(responses.select("body"), [('[{"marca": "Ômega"}]',), ("[]",)])
