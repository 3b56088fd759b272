"""Factories for raw table rows. All test data is synthetic."""

import json
from datetime import timedelta

from tests.support import at


def download(
    timestamp, project="alpha", arrived=None, python="3.11.4", version="1.0", **others
) -> dict:
    details = {"python": python, **others.pop("details", {})}
    return {
        "timestamp": timestamp and at(timestamp),
        "project": project,
        "file": {"project": project, "version": version},
        "details": details,
        "arrived_at": at(arrived or timestamp or "2025-01-01"),
        **others,
    }


def graphql_page(
    page_id, entries, node_type="issues", end_cursor=None, **others
) -> dict:
    connection_fields = {"edges" if node_type == "stargazers" else "nodes": entries}
    body = {
        "data": {
            "repository": {
                node_type: {"pageInfo": {"endCursor": end_cursor}, **connection_fields}
            }
        }
    }
    return {
        "page_id": page_id,
        "crawl_id": 1,
        "repository_owner": "org",
        "repository_name": "tool",
        "node_type": node_type,
        "fetched_at": at("2025-01-01") + timedelta(minutes=7 * page_id),
        "status": 200,
        "body": json.dumps(body),
        **others,
    }


def rest_page(response_id, endpoint, body, page_token=None, **others) -> dict:
    return {
        "response_id": response_id,
        "resource": "items",
        "paginator": "auto",
        "endpoint": endpoint,
        "page_token": page_token,
        "fetched_at": at("2025-01-01") + timedelta(seconds=response_id),
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **others,
    }


def event(event_id, created_at, polled_at="2025-02-01", **others) -> dict:
    return {
        "id": str(event_id),
        "type": "PushEvent",
        "created_at": created_at and at(created_at),
        "repository_owner": "org",
        "repository_name": "tool",
        "polled_at": at(polled_at),
        **others,
    }


def lines(*texts) -> list[tuple]:
    return [
        (line_number, at("2025-01-01"), text) for line_number, text in enumerate(texts)
    ]
