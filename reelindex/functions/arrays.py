"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Mapping

from reelindex.functions import literals


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def lower_each(texts: str) -> str:
    """Lowercase every element, preserving order and duplicates."""
    return f"transform({texts}, element -> lower(element))"


def null_if_empty(array: str) -> str:
    """Convert an empty array to null."""
    return let("elements", array, "if(size(elements) > 0, elements, NULL)")


def labels_where(conditions: Mapping[str, str]) -> str:
    """Return the labels whose condition is true, in the given order."""
    label_exprs = (
        f"if({condition}, {literals.string(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"filter(array({', '.join(label_exprs)}), label -> label IS NOT NULL)"


def transform_runs(keys: str, result: str) -> str:
    """Evaluate ``result`` for each run of consecutive equal values in ``keys``, in linear time.

    ``result`` may reference ``first`` and ``last``, the run's start and end indices. On a sorted
    array this acts as a group-by within a single row, with no shuffle.
    """
    starts = (
        "filter(transform(keys, (key, i) -> if(key <=> get(keys, i - 1), NULL, i)),"
        " i -> i IS NOT NULL)"
    )
    ends = (
        "transform(starts, (start, i) -> coalesce(get(starts, i + 1), size(keys)) - 1)"
    )
    return let(
        "keys",
        keys,
        let("starts", starts, f"zip_with(starts, {ends}, (first, last) -> {result})"),
    )
