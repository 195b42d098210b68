"""Expressions over the fields of a search document."""

from reelindex.functions.arrays import labels_where, null_if_empty
from reelindex.model import DOCUMENT_FIELDS

DOCUMENT_STRUCT = f"struct({', '.join(DOCUMENT_FIELDS)})"


def known_rating(rating: str) -> str:
    """Cast the rating to double. The catalogue uses zero for "not rated", so zero becomes null."""
    return f"if({rating} = 0, NULL, cast({rating} AS double))"


def is_finite(number: str) -> str:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return f"abs({number}) < double('Infinity')"


def person_struct(person_id: str, name: str) -> str:
    """Build a document's person struct from the id, cast to string, and the name."""
    return f"named_struct('id', cast({person_id} AS string), 'full_name', {name})"


def lower_names(people: str) -> str:
    """Lowercase each person's name, leaving the id unchanged."""
    lowercased = person_struct("person.id", "lower(person.full_name)")
    return f"transform({people}, person -> if(person IS NULL, NULL, {lowercased}))"


def extract_names(people: str) -> str:
    """Return the non-null names from an array of people, in order, or null if there are none."""
    return null_if_empty(f"filter(({people}).full_name, name -> name IS NOT NULL)")


def document_json(document: str = DOCUMENT_STRUCT) -> str:
    """Serialize a document to single-line JSON, in declared field order and including nulls."""
    return f"to_json({document}, map('ignoreNullFields', 'false'))"


def differing_fields(left: str, right: str) -> str:
    """Return the sorted names of the fields that differ between two document structs."""
    return labels_where(
        {
            field: f"NOT {left}.{field} <=> {right}.{field}"
            for field in sorted(DOCUMENT_FIELDS)
        }
    )
