"""Sanitize feature names to ASCII letters, digits and underscores, unique ignoring case.

When sanitized names collide, lowercase names take priority, with ties broken by raw name in code
point order. The first keeps the sanitized name. The others are suffixed with a hash of their
origin, so their names stay stable when new categories appear.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
)

_UNSAFE_CHARACTER = "[^A-Za-z0-9_]"
_DIGEST_LENGTH = 12


def clean_name(raw_name: str) -> str:
    return re.sub(_UNSAFE_CHARACTER, "", raw_name)


def make_safe_names(
    raw_names: Mapping[str, str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Sanitize an origin-to-raw-name mapping, avoiding collisions and reserved names."""
    cleaned = {origin: clean_name(raw) for origin, raw in raw_names.items()}

    def collision_priority(origin: str) -> tuple:
        return cleaned[origin] != cleaned[origin].lower(), raw_names[origin], origin

    used_names = {"", *(name.lower() for name in reserved)}
    safe_names = dict(cleaned)
    for origin in sorted(raw_names, key=collision_priority):
        if safe_names[origin].lower() in used_names:
            safe_names[origin] += (
                "_" + hashlib.sha256(origin.encode()).hexdigest()[:_DIGEST_LENGTH]
            )
        used_names.add(safe_names[origin].lower())
    return safe_names


def clean_name_column(raw_name: Column) -> Column:
    return regexp_replace(raw_name, _UNSAFE_CHARACTER, "")


def collision_priority_column(
    cleaned: Column, raw_name: Column, origin: Column
) -> Column:
    """Build the sort key for name collisions; the lowest key keeps the unsuffixed name."""
    return struct(
        (cleaned != lower(cleaned)).alias("mixed_case"),
        raw_name.alias("raw_name"),
        origin.alias("origin"),
    )


def suffixed_name_column(cleaned: Column, origin: Column) -> Column:
    return concat_ws("_", cleaned, substring(sha2(origin, 256), 1, _DIGEST_LENGTH))
