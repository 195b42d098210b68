"""Tests for packing IDs to reduce shuffle size."""

import uuid
from random import Random

from reelindex.functions.packed_ids import pack_id, unpacked
from reelindex.operators.documents import collect_people_per_film
from reelindex.sources.parquet import ParquetTables
from tests.compare import assert_same_rows, collect_rows
from tests.costs import shuffled
from tests.settings import LARGE_DATA_SETTINGS


def test_pack_unpack_round_trip(spark):
    canonical = str(uuid.UUID(bytes=b"jklmnojklmnojklm"))
    ids = [
        canonical,
        canonical.upper(),
        f"{canonical}\n",
        canonical.replace("-", ""),
        "jklmnojklmnojklm",
    ]
    ids += [None, "", "я" * 8, "x" * 15, "x" * 15 + "\0", "x" * 16 + "\0"]
    packed_df = spark.createDataFrame(zip(ids), "id string").selectExpr(
        f"{pack_id('id')} AS id"
    )
    assert [key for (key,) in packed_df.selectExpr(unpacked("id")).collect()] == ids


def test_credit_shuffles_are_smaller_than_string_ids(spark, make_tables, configure):
    rng = Random(2)
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(4000)]
    film_ids, person_ids = ids[:2000], ids[2000:]
    folder = make_tables(
        person=[(person_id, None, None) for person_id in person_ids],
        career=[("c", "actor")],
        persons_filmworks=[
            (film_id, person_id, "c")
            for film_id, person_id in zip(film_ids, person_ids)
        ],
    )
    expected = collect_rows(collect_people_per_film(ParquetTables(spark, folder)))
    configure(LARGE_DATA_SETTINGS)
    with shuffled(spark) as metrics:
        assert_same_rows(
            collect_people_per_film(ParquetTables(spark, folder)), expected
        )
    # Seven IDs per credit: two in each shuffle by role, person and film, plus one from the person table.
    assert metrics.size < 0.85 * 7 * 36 * len(film_ids)
