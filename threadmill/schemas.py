"""Schemas for the site's three entities and the other datasets that the jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

INTEGER = "bigint"
TEXT = "string"
TIMESTAMP = "timestamp_ntz"
DATE = "date"


@dataclass(frozen=True)
class Entity:
    """A record type, defined by its plural name and its column types in table order."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def only(self, *columns: str) -> Entity:
        """Return a copy of the entity with only the given columns, in the given order."""
        return Entity(self.name, {column: self.types[column] for column in columns})


def to_attribute_name(column: str) -> str:
    """Convert a column name to its XML attribute name, e.g. ``owner_user_id`` to ``OwnerUserId``."""
    return "".join(part.capitalize() for part in column.split("_"))


USERS = Entity(
    "users",
    {
        "id": INTEGER,
        "reputation": INTEGER,
        "creation_date": TIMESTAMP,
        "display_name": TEXT,
        "last_access_date": TIMESTAMP,
        "website_url": TEXT,
        "location": TEXT,
        "about_me": TEXT,
        "views": INTEGER,
        "up_votes": INTEGER,
        "down_votes": INTEGER,
        "profile_image_url": TEXT,
        "email_hash": TEXT,
        "age": INTEGER,
    },
)

POSTS = Entity(
    "posts",
    {
        "id": INTEGER,
        "post_type_id": INTEGER,
        "parent_id": INTEGER,
        "accepted_answer_id": INTEGER,
        "creation_date": TIMESTAMP,
        "score": INTEGER,
        "view_count": INTEGER,
        "body": TEXT,
        "owner_user_id": INTEGER,
        "owner_display_name": TEXT,
        "last_editor_user_id": INTEGER,
        "last_editor_display_name": TEXT,
        "last_edit_date": TIMESTAMP,
        "last_activity_date": TIMESTAMP,
        "title": TEXT,
        "tags": TEXT,
        "answer_count": INTEGER,
        "comment_count": INTEGER,
        "favorite_count": INTEGER,
        "closed_date": TIMESTAMP,
        "community_owned_date": TIMESTAMP,
    },
)

COMMENTS = Entity(
    "comments",
    {
        "id": INTEGER,
        "post_id": INTEGER,
        "score": INTEGER,
        "text": TEXT,
        "creation_date": TIMESTAMP,
        "user_display_name": TEXT,
        "user_id": INTEGER,
    },
)


def get_entity(name: str) -> Entity:
    for entity in (USERS, POSTS, COMMENTS):
        if entity.name == name:
            return entity
    raise ValueError(f"unknown entity {name!r}; choose from users, posts, comments")


# Values of post_type_id.
QUESTION = 1
ANSWER = 2

LINES_SCHEMA = "line_no bigint, file_name string, line string"
STORE_ENTRIES_SCHEMA = (
    "host string, hash_name string, entry_key string, entry_value string"
)
