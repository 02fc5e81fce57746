"""A fake API transport that returns scripted responses without network access."""

from pathlib import Path

from ludolake.operators.columns import create_local_df
from tests.support import day


def make_scripted_transport(log_dir: Path, scripts: dict[str, list]):
    """Build a transport that returns each URL's responses in order and logs each call to a file."""
    log_dir.mkdir(exist_ok=True)

    def transport(url: str, timeout: float) -> tuple[int, str]:
        key = url.split("request=")[-1]
        with open(log_dir / key, "a") as call_log:
            call_log.write(".")
        script = scripts.get(key, [(404, "")])
        response = script[min((log_dir / key).stat().st_size, len(script)) - 1]
        if response is None:
            raise TimeoutError("no answer")
        return response

    return transport


def calls(log_dir: Path) -> dict[str, int]:
    return {path.name: path.stat().st_size for path in log_dir.iterdir()}


def make_requests_df(spark, urls):
    rows = [{"run_date": day(0), "url": url} for url in urls]
    return create_local_df(spark, rows, "run_date date, url string")
