"""Column expressions and the fixed vocabulary of the typed graph."""

from typedgraph.functions.columns import (
    colour_channel,
    hash_vertex_id,
    is_missing,
    is_present,
    strict_type_name,
    strict_type_ordinal,
    type_name,
    type_ordinal,
    vertex_label,
    xml_escape,
)
from typedgraph.functions.vocabulary import (
    DISEASE,
    DRUG,
    INTERACTS,
    INTERACTS_LIST,
    TREATS,
    TREATS_LIST,
    TYPE_COLOURS,
    TYPE_NAMES,
)

__all__ = [
    "DISEASE",
    "DRUG",
    "INTERACTS",
    "INTERACTS_LIST",
    "TREATS",
    "TREATS_LIST",
    "TYPE_COLOURS",
    "TYPE_NAMES",
    "colour_channel",
    "hash_vertex_id",
    "is_missing",
    "is_present",
    "strict_type_name",
    "strict_type_ordinal",
    "type_name",
    "type_ordinal",
    "vertex_label",
    "xml_escape",
]
