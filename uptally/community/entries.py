"""Schemas and row mappings for the repository entries returned by a code forge's API."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, posexplode, struct, transform, zeroifnull
from pyspark.sql.types import DataType

from uptally.functions.calendar import parse_instant
from uptally.functions.json import Json
from uptally.operators.ranking import latest_per_key
from uptally.operators.schemas import widen
from uptally.sources import graphql

REPOSITORY_KEY = ("repository_owner", "repository_name")
THREAD_TYPES = ("issues", "pullRequests")
THREAD_KEY = (*REPOSITORY_KEY, "node_type", "number")
# Deduplication order: the version of an entry that sorts highest by these columns is current.
VERSION_COLUMNS = ("fetched_at", "page_id", "entry_no")

# Entry schemas, using the API's field names. Timestamps arrive as strings.
# Keys, counts and flags stay VARIANT and are parsed strictly, because a cast would truncate 1.9 to 1.
USER_SCHEMA = "STRUCT<login STRING, avatarUrl STRING, url STRING>"
REACTIONS_SCHEMA = f"""STRUCT<
    totalCount VARIANT, nodes ARRAY<STRUCT<user {USER_SCHEMA}, content STRING, createdAt STRING>>>"""
COMMENT_SCHEMA = f"""STRUCT<
    id STRING, url STRING, body STRING, author {USER_SCHEMA}, authorAssociation STRING, createdAt STRING,
    reactionGroups ARRAY<STRUCT<content STRING, createdAt STRING>>>"""
THREAD_SCHEMA = f"""STRUCT<
    number VARIANT, url STRING, title STRING, body STRING, author {USER_SCHEMA}, authorAssociation STRING,
    closed VARIANT, closedAt STRING, createdAt STRING, state STRING, updatedAt STRING,
    reactions {REACTIONS_SCHEMA}, comments STRUCT<totalCount VARIANT, nodes ARRAY<{COMMENT_SCHEMA}>>>"""
STAR_SCHEMA = (
    "STRUCT<starredAt STRING, node STRUCT<id VARIANT, login STRING, name STRING>>"
)
FORK_SCHEMA = (
    "STRUCT<id VARIANT, createdAt STRING, owner STRUCT<id STRING, login STRING>>"
)


def _post_columns(post: Column) -> dict[str, Column]:
    """Return the columns shared by threads and comments."""
    return {
        "url": post.url,
        "body": post.body,
        "author_login": post.author.login,
        "author_url": post.author.url,
        "author_avatar_url": post.author.avatarUrl,
        "author_association": post.authorAssociation,
        "created_at": parse_instant(post.createdAt),
    }


def reaction_columns(reactions: Column) -> dict[str, Column]:
    """Return the reaction count and list. The API truncates nested lists, so the count uses ``totalCount``."""
    parsed_reactions = transform(
        reactions.nodes,
        lambda reaction: _struct(
            {
                "user": reaction.user,
                "content": reaction.content,
                "created_at": parse_instant(reaction.createdAt),
            }
        ),
    )
    return {
        "reactions_total_count": zeroifnull(Json(reactions.totalCount).integer()),
        "reactions": parsed_reactions,
    }


def comment_fields(comment: Column) -> Column:
    """Convert an API comment to its stored struct, reducing its reaction groups to ``has_reactions``."""
    has_reactions = exists(
        comment.reactionGroups, lambda group: group.createdAt.isNotNull()
    )
    return _struct(
        {
            "comment_id": comment.id,
            **_post_columns(comment),
            "has_reactions": has_reactions,
        }
    )


def _thread_columns(thread: Column) -> dict[str, Column]:
    return {
        "number": Json(thread.number).integer(),
        "title": thread.title,
        **_post_columns(thread),
        "state": thread.state,
        "closed": Json(thread.closed).boolean(),
        "updated_at": parse_instant(thread.updatedAt),
        "closed_at": parse_instant(thread.closedAt),
        **reaction_columns(thread.reactions),
        "comments_total_count": zeroifnull(Json(thread.comments.totalCount).integer()),
        "comments": transform(thread.comments.nodes, comment_fields),
    }


def _star_columns(star: Column) -> dict[str, Column]:
    user_columns = {
        "id": Json(star.node.id).text(),
        "login": star.node.login,
        "name": star.node["name"],
    }
    return {**user_columns, "starred_at": parse_instant(star.starredAt)}


def _fork_columns(fork: Column) -> dict[str, Column]:
    return {
        "id": Json(fork.id).text(),
        "created_at": parse_instant(fork.createdAt),
        "owner_id": fork.owner.id,
        "owner_login": fork.owner.login,
    }


def _struct(fields: Mapping[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


@dataclass(frozen=True)
class ResourceSpec:
    """A forge resource's node types, entry schema, per-repository key and column mapping."""

    node_types: Sequence[str]
    schema: str
    key: str
    columns: Callable[[Column], dict[str, Column]]

    def rows(self, pages: DataFrame) -> DataFrame:
        """Explode the output of :func:`read_pages` into one row per entry version, dropping null keys."""
        resource_pages = pages.filter(col("node_type").isin(*self.node_types))
        entries = resource_pages.select(
            "*", posexplode("entries").alias("entry_no", "entry")
        )
        columns = [
            value.alias(name) for name, value in self.columns(col("entry")).items()
        ]
        rows = entries.select(*REPOSITORY_KEY, "node_type", *columns, *VERSION_COLUMNS)
        return rows.filter(col(self.key).isNotNull())

    def versions(self, raw_pages: DataFrame) -> DataFrame:
        """Parse raw pages and return every entry version, as in :meth:`rows`."""
        return self.rows(read_pages(raw_pages, [self]))

    def latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, [*REPOSITORY_KEY, "node_type", self.key], VERSION_COLUMNS
        )

    def current(self, raw_pages: DataFrame) -> DataFrame:
        """Return the latest version of each entry, as stored after syncing all of ``raw_pages``."""
        return self.latest(self.versions(raw_pages))


THREADS = ResourceSpec(THREAD_TYPES, THREAD_SCHEMA, "number", _thread_columns)
# Resource specs, keyed by target table name.
RESOURCES = {
    "issues": ResourceSpec(["issues"], THREAD_SCHEMA, "number", _thread_columns),
    "pull_requests": ResourceSpec(
        ["pullRequests"], THREAD_SCHEMA, "number", _thread_columns
    ),
    "stargazers": ResourceSpec(["stargazers"], STAR_SCHEMA, "id", _star_columns),
    "forks": ResourceSpec(["forks"], FORK_SCHEMA, "id", _fork_columns),
}


def read_pages(raw_pages: DataFrame, specs: Collection[ResourceSpec]) -> DataFrame:
    """Parse the pages of the given resources in a single pass, using their merged schema."""
    schema = reduce(widen, (DataType.fromDDL(spec.schema) for spec in specs))
    node_types = [name for spec in specs for name in spec.node_types]
    resource_pages = raw_pages.filter(col("node_type").isin(node_types))
    return graphql.parse_pages(resource_pages, schema.simpleString())
