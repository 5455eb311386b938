"""Tests for the HTTP layer, using an adapter that returns canned responses. No socket is opened.

All hosts, accounts, passwords and tokens are fake.
"""

import io
import json
from urllib.parse import parse_qs

import pytest
import requests
from requests.adapters import BaseAdapter

from bipush import OptionError, RetryPolicy, Service, ServiceError
from bipush.service.auth import Credentials
from bipush.service.http import HttpTransport, PasswordLogin
from bipush.service.protocol import BatchId, Target, WireColumn

API_URL = "https://dashboards.example/v1"
JSON_HEADERS = {"Content-Type": "application/json; charset=utf-8"}


class PlaybackAdapter(BaseAdapter):
    def __init__(self, *responses):
        super().__init__()
        self.answers = list(responses)
        self.requests = []
        self.timeouts = []

    def send(self, request, timeout=None, **_):
        self.requests.append(request)
        self.timeouts.append(timeout)
        canned_response = self.answers.pop(0)
        if isinstance(canned_response, Exception):
            raise canned_response
        response = requests.Response()
        response.status_code, response.reason, body, headers = canned_response
        response.headers.update(headers)
        response.raw = io.BytesIO(body.encode())
        response.request, response.url = request, request.url
        return response

    def close(self):
        pass

    def session(self):
        session = requests.Session()
        session.mount("https://", self)
        return session


def ok_response(content=None):
    return 200, "OK", "" if content is None else json.dumps(content), JSON_HEADERS


def make_service(adapter, uri=API_URL):
    tokens = iter(f"made-up-token-{n}" for n in range(9))
    transport = HttpTransport(uri, adapter.session)
    retry_policy = RetryPolicy(outage_seconds=0)
    return Service(transport, Credentials(lambda: next(tokens)), retries=retry_policy)


@pytest.fixture
def pauses(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("bipush.service.client.time.sleep", sleep_durations.append)
    return sleep_durations


def test_client_sends_expected_request_for_each_endpoint():
    listing = {"value": [{"id": "1", "name": "Größe", "more": True}]}
    adapter = PlaybackAdapter(
        ok_response(listing),
        ok_response(listing),
        ok_response({"id": "d"}),
        ok_response(listing),
        ok_response(),
        ok_response(),
        ok_response(),
    )
    target = Target("g", "d", "My Table", (WireColumn("né", "String"),))
    with make_service(adapter).connect() as client:
        assert client.groups() == client.datasets() == [("1", "Größe")]
        assert (
            client.create_dataset("g", "D", {"My Table": target.columns}, "none") == "d"
        )
        assert client.tables("g", "d") == ["Größe"]
        client.update_schema(target)
        client.add_rows(target.rows_path, b'{"rows":[]}', BatchId(1), 0)
        client.clear_rows(target)

    assert [(r.method, r.url.removeprefix(API_URL)) for r in adapter.requests] == [
        ("GET", "/groups"),
        ("GET", "/datasets"),
        ("POST", "/groups/g/datasets?retentionPolicy=none"),
        ("GET", "/groups/g/datasets/d/tables"),
        ("PUT", "/groups/g/datasets/d/tables/My%20Table"),
        ("POST", "/groups/g/datasets/d/tables/My%20Table/rows"),
        ("DELETE", "/groups/g/datasets/d/tables/My%20Table/rows"),
    ]
    assert {r.headers["Authorization"] for r in adapter.requests} == {
        "Bearer made-up-token-0"
    }
    update_request = adapter.requests[4]
    assert update_request.headers["Content-Type"] == JSON_HEADERS["Content-Type"]
    assert update_request.body.decode() == (
        '{"name":"My Table","columns":[{"name":"né","dataType":"String"}]}'
    )
    assert set(adapter.timeouts) == {30}


@pytest.mark.parametrize(
    ("answer", "text"),
    [
        (
            (400, "Bad", '{"error":{"message":"nö \\"way\\""}}', JSON_HEADERS),
            'nö "way"',
        ),
        (
            (400, "Bad", '{"error":{"message":7}}', JSON_HEADERS),
            '{"error":{"message":7}}',
        ),
        ((500, "Oops", '{"error":{"mess', JSON_HEADERS), '{"error":{"mess'),
        ((500, "Oops", '{"error":{"message":"x"}}', {}), '{"error":{"message":"x"}}'),
        ((404, "Not Found", "", JSON_HEADERS), "Not Found"),
        ((302, "Found", "", {"Location": "https://elsewhere.example/"}), "Found"),
        ((403, "No", "made-up-token-0 may not", {}), "[token] may not"),
        (requests.ReadTimeout("Bearer made-up-token-0"), "no answer (ReadTimeout)"),
    ],
)
def test_service_error_messages(answer, text):
    with make_service(PlaybackAdapter(answer)).connect() as client, pytest.raises(
        ServiceError
    ) as exc_info:
        client.groups()
    assert str(exc_info.value) == text


def test_request_path_cannot_override_host():
    adapter = PlaybackAdapter(ok_response())
    with make_service(adapter, "https://dashboards.example").connect() as client:
        client.add_rows("@elsewhere.example/rows", b"{}", BatchId(1), 0)
    assert adapter.requests[0].url.startswith("https://dashboards.example/")


def test_raises_when_refreshed_token_is_rejected():
    adapter = PlaybackAdapter(*[(401, "Unauthorized", "", {})] * 2)
    with make_service(adapter).connect() as client, pytest.raises(ServiceError):
        client.groups()
    assert [r.headers["Authorization"][-1] for r in adapter.requests] == ["0", "1"]


def test_uses_exponential_backoff_unless_retry_after_is_set(pauses):
    retryable_responses = [
        (429, "", "", {}),
        (503, "", "", {}),
        (429, "", "", {"Retry-After": "7"}),
    ]
    adapter = PlaybackAdapter(
        *retryable_responses,
        (429, "", "", {"Retry-After": "9999"}),
        ok_response({"value": []}),
    )
    with make_service(adapter).connect() as client:
        assert client.groups() == []
    assert 0.5 <= pauses[0] <= 1 <= pauses[1] <= 2
    assert pauses[2:] == [7, RetryPolicy().longest_pause_seconds]


def test_refreshes_expired_token_before_use():
    tokens = iter(["made-up-old", "made-up-new"])
    credentials = Credentials(lambda: next(tokens), max_age_seconds=-1)
    assert [credentials.token(), credentials.token()] == ["made-up-old", "made-up-new"]


def test_password_login():
    adapter = PlaybackAdapter(
        ok_response({"access_token": "made-up"}), (400, "Bad", "made-up-password", {})
    )
    login = PasswordLogin(
        API_URL, "app", "ada", "made-up-password", new_session=adapter.session
    )
    assert login() == "made-up"
    assert parse_qs(adapter.requests[0].body) == {
        "grant_type": ["password"],
        "client_id": ["app"],
        "username": ["ada"],
        "password": ["made-up-password"],
    }
    with pytest.raises(ServiceError, match="status 400") as exc_info:
        login()
    assert "made-up-password" not in f"{exc_info.value} {login!r}"


def test_config_defaults_and_overrides(spark, configure):
    with pytest.raises(OptionError, match="'spark.bipush.uri' must be specified"):
        Service.from_session(spark, tokens=str)
    configure({"spark.bipush.uri": API_URL})
    default_service = Service.from_session(spark, tokens=str)
    assert (
        default_service.batch_size,
        default_service.max_partitions,
        default_service.timeout,
    ) == (10_000, 5, 30)
    assert default_service.journal is None

    configure({"spark.bipush.batch_size": "7", "spark.bipush.max_partitions": "2"})
    custom_service = Service.from_session(spark, tokens=str)
    assert (custom_service.batch_size, custom_service.max_partitions) == (7, 2)


@pytest.mark.parametrize(
    ("key", "value"),
    [("batch_size", v) for v in ("0", "-5", "2.5", " 5", "3000000000")]
    + [("time_zone", "Mars")],
)
def test_rejects_invalid_config(spark, configure, key, value):
    configure({f"spark.bipush.{key}": value})
    with pytest.raises(OptionError, match=key):
        Service.offline(spark)


def test_env_vars_override_account_config(spark, configure, monkeypatch):
    account_config = {
        "uri": API_URL,
        "token.uri": API_URL,
        "clientid": "app",
        "username": "ada",
    }
    configure({f"spark.bipush.{key}": value for key, value in account_config.items()})
    with pytest.raises(OptionError, match="'spark.bipush.password' must be specified"):
        Service.from_session(spark)

    monkeypatch.setenv("BIPUSH_USERNAME", "grace")
    monkeypatch.setenv("BIPUSH_PASSWORD", "made-up-password")
    monkeypatch.setattr(
        PasswordLogin, "__call__", lambda self: f"{self.client_id} {self.username}"
    )
    assert Service.from_session(spark).credentials.token() == "app grace"
