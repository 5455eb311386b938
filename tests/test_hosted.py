"""End-to-end streaming test using each writer's real HTTP and auth code with an in-process server.

All hosts, accounts and tokens are fake.
"""

import io
import json
import sys
import uuid
from functools import partial

import requests
from pyspark import cloudpickle
from requests.adapters import BaseAdapter

from bipush.jobs.feeds import start_live_posts
from bipush.service.auth import Credentials
from bipush.service.http import HttpTransport, PasswordLogin
from bipush.service.protocol import Request, Response
from bipush.sources.replay import replay
from tests.helpers import accepted, delivered_ids, read_sent_requests

cloudpickle.register_pickle_by_value(sys.modules[__name__])

API = "https://dashboards.example/v1"
LOGIN = "https://login.example/token"


class FakeHost(BaseAdapter):
    """Issues file-backed tokens and forwards authenticated requests to an offline service."""

    def __init__(self, offline, tokens):
        super().__init__()
        self.offline, self.tokens = offline, tokens

    def send(self, request, timeout=None, **_):
        assert timeout == 30
        service_response = self.answer(request)
        response = requests.Response()
        response.status_code, response.raw = service_response.status, io.BytesIO(
            service_response.body.encode()
        )
        return response

    def answer(self, request):
        if request.url == LOGIN:
            token = uuid.uuid4().hex
            (self.tokens / token).write_text("valid")
            return Response(200, body=json.dumps({"access_token": token}))
        token = request.headers["Authorization"].removeprefix("Bearer ")
        if (self.tokens / token).read_text() != "valid":
            return Response(401)
        with self.offline.open(30) as send:
            return send(
                Request(
                    request.method, request.url.removeprefix(API), request.body, token
                )
            )

    def close(self):
        pass


def session_to(offline, tokens):
    session = requests.Session()
    session.mount("https://", FakeHost(offline, tokens))
    return session


def test_stream_refreshes_expired_token(spark, service, tmp_path):
    token_dir = tmp_path / "tokens"
    token_dir.mkdir()
    session_factory = partial(session_to, service.transport, token_dir)
    login = PasswordLogin(
        LOGIN, "app", "ada", "made-up-password", new_session=session_factory
    )
    http_service = service.with_settings(
        transport=HttpTransport(API, session_factory), credentials=Credentials(login)
    )
    posts_df = spark.range(0, 60, 1, 4).selectExpr(
        "id AS post_id",
        "timestamp_seconds(id) AS created_at",
        "'héllo' AS text",
        "named_struct('screen_name', 'ada') AS author",
    )
    with replay(posts_df, "post_id") as source:
        feed = start_live_posts(
            source.stream, checkpoint=str(tmp_path / "feed"), service=http_service
        )
        source.advance(feed.query)
        (first_token_file,) = token_dir.iterdir()
        first_token_file.write_text("expired")
        source.play(feed.query)

    assert delivered_ids(service) == list(range(60))
    assert accepted(service, "create")[0]["url_path"].endswith("=basicFIFO")
    unauthorized_run_ids = {
        r["run_id"] for r in read_sent_requests(service) if r["status"] == 401
    }
    assert len(unauthorized_run_ids) == 1
