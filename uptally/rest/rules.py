"""Rules that ignore or rewrite responses based on their status and content."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    map_filter,
    to_json,
    to_variant_object,
    transform_values,
    when,
)

from uptally.errors import raise_if_not_empty
from uptally.functions.json import (
    PARSED_COLUMN,
    Json,
    document,
    parse_documents,
    path_keys,
)


class BodyTransform(Protocol):
    """A transformation applied to a response body."""

    def changes(self, body: Json) -> Column:
        """Count the fields this transform modifies. If there are none, the body is left unchanged."""

    def rewritten(self, body: Json) -> Column:
        """Return the transformed body as a JSON string."""


@dataclass(frozen=True)
class RemoveField:
    """Removes a key from each object in the array at ``data_path``."""

    key: str
    data_path: str = "data"

    def changes(self, body: Json) -> Column:
        records = body.at(self.data_path).elements()
        return array_size(F.filter(records, lambda item: Json(item)[self.key].exists()))

    def rewritten(self, body: Json) -> Column:
        def remove_key(item: Column) -> Column:
            remaining_fields = map_filter(
                Json(item).fields(), lambda key, _: key != self.key
            )
            return coalesce(to_variant_object(remaining_fields), item)

        records = to_variant_object(
            F.transform(body.at(self.data_path).elements(), remove_key)
        )
        return to_json(_set_nested_value(body, path_keys(self.data_path), records))


@dataclass(frozen=True)
class ResponseRule:
    """Matches responses by status code, body substring or both, and either ignores or keeps them."""

    status: int | None = None
    content: str | None = None
    ignore: bool = False
    rewrite: BodyTransform | None = None

    def matches(self) -> Column:
        condition = lit(True)
        if self.status is not None:
            condition &= col("status") == self.status
        if self.content is not None:
            condition &= col("body").contains(self.content)
        return condition


def outcome(rules: Sequence[ResponseRule]) -> Column:
    """Return ``ignored`` or ``kept`` per the first matching rule, or ``failed`` for an unhandled error status."""
    rule_outcomes = [
        when(rule.matches(), "ignored" if rule.ignore else "kept") for rule in rules
    ]
    return coalesce(*rule_outcomes, when(col("status") < 400, "kept"), lit("failed"))


def apply_rules(
    responses: DataFrame, rules: Sequence[ResponseRule], strict: bool = False
) -> DataFrame:
    """Add ``rule_no``, ``outcome`` and ``removed_fields``. Only kept responses retain a ``body``.

    With ``strict``, raise if any response failed.
    """
    numbered_rules = list(enumerate(rules, start=1))
    rule_matches = [when(rule.matches(), rule_no) for rule_no, rule in numbered_rules]
    classified_df = responses.withColumns(
        {
            "rule_no": coalesce(*rule_matches, lit(None).cast("int")),
            "outcome": outcome(rules),
        }
    )
    if strict:
        failed_df = classified_df.filter(col("outcome") == "failed")
        raise_if_not_empty(
            failed_df.select("endpoint", "page_token", "status"), "failed responses"
        )

    removed_count = lit(0)
    body = when(col("outcome") == "kept", col("body"))
    transforms = {
        rule_no: rule.rewrite
        for rule_no, rule in numbered_rules
        if rule.rewrite and not rule.ignore
    }
    for rule_no, transform in transforms.items():
        should_rewrite = (col("rule_no") == rule_no) & (
            transform.changes(document()) > 0
        )
        removed_count = when(should_rewrite, transform.changes(document())).otherwise(
            removed_count
        )
        body = when(should_rewrite, transform.rewritten(document())).otherwise(body)
    if transforms:
        classified_df = parse_documents(classified_df, "body")
    return classified_df.withColumns(
        {"removed_fields": removed_count, "body": body}
    ).drop(PARSED_COLUMN)


def _set_nested_value(container: Json, keys: Sequence[str], value: Column) -> Column:
    if not keys:
        return value
    nested_value = _set_nested_value(container[keys[0]], keys[1:], value)
    updated_fields = transform_values(
        container.fields(),
        lambda key, old_value: when(key == keys[0], nested_value).otherwise(old_value),
    )
    return to_variant_object(updated_fields)
