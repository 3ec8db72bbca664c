"""Column expressions: scalar derivations, survivorship rules and packing helpers."""

from goldrecord.functions.fields import pack_fields, unpack_fields
from goldrecord.functions.rules import (
    fill_if_blank,
    is_blank,
    is_real,
    override_unless_blank,
)
from goldrecord.functions.text import (
    VIDEO_URL_PATTERN,
    composite_label,
    normalise_name,
    size_text,
    strip_white_space,
    video_id,
)

__all__ = [
    "VIDEO_URL_PATTERN",
    "composite_label",
    "fill_if_blank",
    "is_blank",
    "is_real",
    "normalise_name",
    "override_unless_blank",
    "pack_fields",
    "size_text",
    "strip_white_space",
    "unpack_fields",
    "video_id",
]
