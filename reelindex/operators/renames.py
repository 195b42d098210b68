"""Apply person name changes to stored documents without reading the link tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.documents import extract_names, person_struct
from reelindex.model import DOCUMENT_FIELDS, NAME_FIELDS, PEOPLE_FIELDS
from reelindex.operators.postings import explode_people


def _apply_patches_expr(people_col: str, patches_col: str) -> str:
    """Return a SQL expression that patches a people array in time linear in its length.

    Patches must be sorted by position. They are padded with nulls to align with the array.
    """
    gap = f"patch.value_no - coalesce(get({patches_col}, i - 1).value_no, -1) - 1"
    padded = (
        f"transform(sequence({gap}, 0, -1), ahead -> if(ahead = 0, patch.person, NULL))"
    )
    aligned = f"flatten(transform({patches_col}, (patch, i) -> {padded}))"
    return f"zip_with({people_col}, {aligned}, (old, new) -> coalesce(new, old))"


def patch_renamed_people(documents: DataFrame, people: DataFrame) -> DataFrame:
    """Update stale person names from ``people`` and return only the affected documents.

    A role's name array is rebuilt only if its people array changed.
    """
    new_names_df = people.selectExpr("id AS person_id", "lower(full_name) AS new_name")
    credits_df = explode_people(documents).join(new_names_df, "person_id")
    patch = f"struct(value_no, {person_struct('person_id', 'new_name')} AS person)"
    patch_aggs = (
        f"sort_array(collect_list({patch}) FILTER (WHERE path = '{path}')) AS {path}_patches"
        for path in PEOPLE_FIELDS
    )
    patches_df = (
        credits_df.filter("NOT full_name <=> new_name")
        .groupBy("id")
        .agg(*map(F.expr, patch_aggs))
    )
    people_cols = {
        path: F.expr(_apply_patches_expr(path, f"{path}_patches"))
        for path in PEOPLE_FIELDS
    }
    name_cols = {
        field: F.expr(f"if(size({path}_patches) > 0, {extract_names(path)}, {field})")
        for path, field in zip(PEOPLE_FIELDS, NAME_FIELDS)
    }
    patched_df = (
        documents.join(patches_df, "id").withColumns(people_cols).withColumns(name_cols)
    )
    return patched_df.selectExpr(*DOCUMENT_FIELDS)
