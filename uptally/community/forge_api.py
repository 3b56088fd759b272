"""GraphQL request builders for a code forge. Selection sets are derived from the entry schemas."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    create_map,
    format_string,
    from_json,
    lit,
    map_concat,
    split,
    struct,
    substring_index,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from uptally.community.reactions import LOOKUP_RESPONSE_SCHEMA
from uptally.functions.json import Json
from uptally.functions.urls import join_url
from uptally.rest.paging import Paginator

NESTED_PAGE_SIZE = 100


def build_endpoint(api_url: str, *subject_columns: str) -> Column:
    """Build an endpoint with ``subject_columns`` as JSON in the URL fragment, since all requests share one URL."""
    return concat(
        join_url(lit(api_url), lit("graphql#")), to_json(struct(*subject_columns))
    )


@dataclass(frozen=True)
class ListPages(Paginator):
    """Paginator for a repository's GraphQL connection, newest first. The URL fragment identifies the repository."""

    node_type: str
    entry_schema: str
    page_size: int = 100

    @property
    def data_path(self) -> str:
        return f"data.repository.{self.node_type}.{self._list_name}"

    @property
    def _list_name(self) -> str:
        return "edges" if self.node_type == "stargazers" else "nodes"

    def next_token(self, body: Json) -> Column:
        return body.at(f"data.repository.{self.node_type}.pageInfo.endCursor").token()

    def request(self) -> dict[str, Column]:
        order_field = "STARRED_AT" if self.node_type == "stargazers" else "CREATED_AT"
        arguments = f"first: {self.page_size}, after: $after, orderBy: {{field: {order_field}, direction: DESC}}"
        selection_set = _build_selection_set(
            self._list_name, DataType.fromDDL(self.entry_schema)
        )
        query = (
            "query($repository_owner: String!, $repository_name: String!, $after: String) {"
            " repository(owner: $repository_owner, name: $repository_name) {"
            f" {self.node_type}({arguments}) {{ pageInfo {{ endCursor }} {selection_set} }}"
            " } rateLimit { cost remaining } }"
        )
        variables = map_concat(
            _parse_subject("map<string,string>"), create_map(lit("after"), "page_token")
        )
        return _build_post_request(
            lit(query).alias("query"), variables.alias("variables")
        )


class ReactionLookup(Paginator):
    """A single batched request for comment reactions. The URL fragment holds the ``comment_ids``."""

    def request(self) -> dict[str, Column]:
        selection_set = _build_selection_set(
            "... on IssueComment", DataType.fromDDL(LOOKUP_RESPONSE_SCHEMA)
        )

        def build_node_query(comment_id: Column, index: Column) -> Column:
            id_literal = to_json(comment_id.cast("variant"))
            return format_string(
                f"node_%d: node(id: %s) {{ {selection_set} }}", index, id_literal
            )

        node_queries = array_join(
            transform(
                _parse_subject("comment_ids ARRAY<STRING>").comment_ids,
                build_node_query,
            ),
            " ",
        )
        return _build_post_request(
            format_string("{ %s rateLimit { cost remaining } }", node_queries).alias(
                "query"
            )
        )


def _parse_subject(schema: str) -> Column:
    return from_json(split("endpoint", "#", 2)[1], schema)


def _build_post_request(*payload_fields: Column) -> dict[str, Column]:
    return {
        "url": substring_index("endpoint", "#", 1),
        "payload": to_json(struct(*payload_fields)),
    }


def _build_selection_set(name: str, data_type: DataType) -> str:
    """Build a GraphQL selection set that requests exactly the fields of a schema."""
    if isinstance(data_type, ArrayType):
        return _build_selection_set(name, data_type.elementType)
    if not isinstance(data_type, StructType):
        return name
    limit = f"(first: {NESTED_PAGE_SIZE})" if "nodes" in data_type.names else ""
    fields = " ".join(
        _build_selection_set(field.name, field.dataType) for field in data_type
    )
    return f"{name}{limit} {{ {fields} }}"
