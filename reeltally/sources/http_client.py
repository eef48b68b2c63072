"""HTTP client for live lookups, with keep-alive, timeout, redirect and proxy support."""

import http.client
from base64 import b64encode
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import SplitResult, unquote, urlencode, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

from reeltally.sources.task_files import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a title and a year and returns the status and body. Any exception is a failed request.
RequestSender = Callable[[str, int], tuple[int, str]]
# Opens a connection for one task.
Transport = Callable[[], AbstractContextManager[RequestSender]]
# Takes a scheme, a host and a connect timeout in seconds, and returns an unopened connection.
ConnectionFactory = Callable[[str, str, float], http.client.HTTPConnection]

MAX_REDIRECTS = 30

_REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def dial_network(scheme: str, host: str, timeout: float) -> http.client.HTTPConnection:
    connection_classes = {
        "http": http.client.HTTPConnection,
        "https": http.client.HTTPSConnection,
    }
    return connection_classes[scheme](host, timeout=timeout)


def http_transport(
    endpoint: str,
    api_key: str,
    connect_timeout: float = 5,
    read_timeout: float = 20,
    dial: ConnectionFactory = dial_network,
) -> Transport:
    """Create a transport that reuses one connection per host in each task.

    Timeouts are in seconds. Each request follows up to ``MAX_REDIRECTS`` redirects and uses the
    proxies configured in the executor's environment.
    """
    endpoint_url = urlsplit(endpoint)
    if endpoint_url.scheme not in ("http", "https"):
        raise ValueError(f"The endpoint must be an http or https URL, not {endpoint!r}")

    @contextmanager
    def connect() -> Iterator[RequestSender]:
        session = _Session(dial, connect_timeout, read_timeout)

        def send(title: str, year: int) -> tuple[int, str]:
            # The query parameter names are defined by the service's API.
            query = urlencode(
                {"apikey": api_key, "t": title, "y": year, "type": "movie"}
            )
            return session.get(endpoint_url._replace(query=query).geturl())

        try:
            yield send
        finally:
            session.close()

    return connect


class _Session:
    def __init__(
        self, dial: ConnectionFactory, connect_timeout: float, read_timeout: float
    ):
        self._dial = dial
        self._connect_timeout = connect_timeout
        self._read_timeout = read_timeout
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def get(self, url: str) -> tuple[int, str]:
        for _ in range(MAX_REDIRECTS + 1):
            response, body = self._exchange(urlsplit(url)._replace(fragment=""))
            if response.status not in _REDIRECT_STATUSES or not response.getheader(
                "Location"
            ):
                return response.status, body.decode(errors="replace")
            url = urljoin(url, response.getheader("Location"))
        raise http.client.HTTPException(f"More than {MAX_REDIRECTS} redirects")

    def close(self) -> None:
        while self._connections:
            self._connections.popitem()[1].close()

    def _exchange(self, url: SplitResult) -> tuple[http.client.HTTPResponse, bytes]:
        origin = (url.scheme, url.netloc)
        proxy = _resolve_proxy(url)
        if origin not in self._connections:
            host = (proxy or url).netloc.rpartition("@")[2]
            self._connections[origin] = self._dial(
                url.scheme, host, self._connect_timeout
            )
            if proxy and url.scheme == "https":
                self._connections[origin].set_tunnel(
                    url.netloc, headers=_proxy_auth_headers(proxy)
                )

        connection = self._connections[origin]
        url = url._replace(path=url.path or "/")
        try:
            if proxy and url.scheme == "http":
                connection.request(
                    "GET", url.geturl(), headers=_proxy_auth_headers(proxy)
                )
            else:
                connection.request("GET", url._replace(scheme="", netloc="").geturl())
            connection.sock.settimeout(self._read_timeout)
            response = connection.getresponse()
            return response, response.read()
        except Exception:
            self._connections.pop(origin).close()
            raise


def _resolve_proxy(url: SplitResult) -> SplitResult | None:
    proxy = getproxies().get(url.scheme)
    if not proxy or proxy_bypass(url.netloc):
        return None
    return urlsplit(proxy if "://" in proxy else f"http://{proxy}")


def _proxy_auth_headers(proxy: SplitResult) -> dict[str, str]:
    if proxy.username is None:
        return {}
    token = b64encode(
        unquote(f"{proxy.username}:{proxy.password or ''}").encode()
    ).decode()
    return {"Proxy-Authorization": f"Basic {token}"}
