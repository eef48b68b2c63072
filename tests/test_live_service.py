"""Tests for live lookups using stubbed transports. No test opens a network connection."""

import http.client
from contextlib import nullcontext
from unittest.mock import Mock, call

import pytest

from reeltally.operators.lookup import RecordedResponses
from reeltally.sources.http_client import MAX_REDIRECTS, http_transport
from reeltally.sources.live_service import LiveService
from reeltally.sources.tables import LOOKUP_RESPONSES
from tests import odd_rows
from tests.support import CREDENTIAL, NOW, assert_same_rows, column, make_dataframe

MOVIES_DDL = """batch_id string, run_id string, source_movie_id bigint, source_title string,
    estimated_release_year bigint"""


def test_live_and_recorded_lookups_match_for_all_response_types(spark):
    responses = {
        (row["title"], row["requested_year"]): row for row in odd_rows.RESPONSES
    }

    def send_request(title, year):
        row = responses.get((title, year), {"http_status": None})
        if row["http_status"] is None:
            raise ConnectionResetError(f"GET /?apikey={CREDENTIAL}")
        return row["http_status"], row["response_text"]

    titles = sorted({title for title, _ in responses})
    movies_df = make_dataframe(
        spark,
        MOVIES_DDL,
        [(name, "run", n, name, 2020) for n, name in enumerate(titles)],
    )
    live = LiveService(lambda: nullcontext(send_request), CREDENTIAL)
    recorded = RecordedResponses(
        make_dataframe(spark, LOOKUP_RESPONSES.ddl, odd_rows.RESPONSES), CREDENTIAL
    )
    assert_same_rows(
        *(
            service.fetch(movies_df, NOW).drop("requested_at")
            for service in (live, recorded)
        )
    )


def test_each_connection_stops_on_quota_error_and_records_each_request_once(
    spark, tmp_path
):
    def send_request(title, year):
        (tmp_path / title).touch(exist_ok=False)
        return 429, ""

    movies_df = make_dataframe(
        spark, MOVIES_DDL, [("batch", "run", n, f"Film {n}", 2020) for n in range(40)]
    )
    attempts_df = LiveService(
        lambda: nullcontext(send_request), CREDENTIAL, connections=3
    ).fetch(movies_df, NOW)

    assert column(attempts_df, "outcome") == ["quota_exceeded"] * 3
    assert set(column(attempts_df, "requested_title")) == {
        file.name for file in tmp_path.iterdir()
    }


def test_any_transport_error_is_recorded_as_failed_attempt(spark):
    def send_request(title, year):
        if title == "Film 4":
            raise ValueError(f"bad URL /?apikey={CREDENTIAL}")
        return 503, "[" * 10**5 + "\ud800"

    movies_df = make_dataframe(
        spark, MOVIES_DDL, [("batch", "run", n, f"Film {n}", 2020) for n in range(6)]
    )
    attempts_df = LiveService(
        lambda: nullcontext(send_request), CREDENTIAL, connections=1
    ).fetch(movies_df, NOW)
    assert column(attempts_df, "http_status") == [503, 503, 503, 503, None, 503]
    assert CREDENTIAL not in str(attempts_df.collect())


def test_http_transport_follows_cross_host_redirects_up_to_limit():
    def make_redirect(location):
        return Mock(status=301, getheader={"Location": location}.get)

    connect = Mock()
    responses = [
        make_redirect("//new.invalid/v2?q"),
        Mock(status=200, read=lambda: b"found"),
    ]
    connect.return_value.getresponse.side_effect = responses + [
        make_redirect("/again")
    ] * (MAX_REDIRECTS + 1)
    with http_transport(
        "https://films.invalid", CREDENTIAL, dial=connect
    )() as send_request:
        assert send_request("A", 2020) == (200, "found")
        connect.assert_called_with("https", "new.invalid", 5)
        connect.return_value.request.assert_called_with("GET", "/v2?q")
        with pytest.raises(http.client.HTTPException, match="redirects"):
            send_request("B", 2020)


def test_http_transport_uses_proxy_from_environment(monkeypatch):
    # The proxy credentials are dummy values.
    monkeypatch.setenv("https_proxy", "http://me:pw@proxy.invalid:3128")
    connect = Mock()
    with http_transport(
        "https://films.invalid", CREDENTIAL, dial=connect
    )() as send_request:
        send_request("A", 2020)
    connect.assert_called_once_with("https", "proxy.invalid:3128", 5)
    auth_headers = {"Proxy-Authorization": "Basic bWU6cHc="}
    connect.return_value.set_tunnel.assert_called_once_with(
        "films.invalid", headers=auth_headers
    )


def test_http_transport_reuses_connection_and_sets_connect_and_read_timeouts(
    monkeypatch,
):
    connect = Mock()
    connection = connect.return_value
    connection.getresponse.side_effect = [
        Mock(status=200, read=lambda: "é".encode()),
        TimeoutError,
    ]
    monkeypatch.setattr(http.client, "HTTPSConnection", connect)

    with http_transport("https://films.invalid/v1", CREDENTIAL)() as send_request:
        assert send_request("A & B", 2020) == (200, "é")
        with pytest.raises(TimeoutError):
            send_request("C", 2019)
        connection.close.assert_called_once()

    connect.assert_called_once_with("films.invalid", timeout=5)
    connection.sock.settimeout.assert_called_with(20)
    target = f"/v1?apikey={CREDENTIAL}&t=A+%26+B&y=2020&type=movie"
    assert connection.request.call_args_list[0] == call("GET", target)
