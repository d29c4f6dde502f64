"""Tests for the format and round-tripping of line protocol dumps. All points are synthetic."""

from pathlib import Path
from random import Random

import pytest
from pulseloom.jobs.points import export_dump, import_dump, import_points
from pulseloom.signals import ACM, POINT_KEY, RRI
from pulseloom.sources.store import Store
from tests.building import T0, make_df, make_point, collect_sorted_rows

ENERGY_SCHEMA = "width string, user_id string, bucket_end timestamp, energy double"


def test_dump_round_trip_preserves_arbitrary_tags_strings_and_numbers(
    spark, store, tmp_path
):
    rng = Random(1)

    def random_text():
        return "".join(
            rng.choices(
                [*'\\\\ ,="\n\rnr#é \x85', ",user=", " x_acm=1"], k=rng.randint(0, 6)
            )
        )

    def random_number():
        return rng.choice(
            [
                None,
                5e-324,
                -1.7976931348623157e308,
                rng.gauss(0, 1) * 10 ** rng.randint(-9, 20),
            ]
        )

    rows = [
        make_point(
            ACM,
            T0 + n,
            1,
            random_number(),
            random_number(),
            user=random_text(),
            device=random_text(),
            sensibility=random_text(),
        )
        for n in range(500)
    ]
    rows.append(
        make_point(
            ACM, T0, None, None, None, user="\\ " * 20_000, sensibility='"' * 20_000
        )
    )
    import_points({ACM: make_df(spark, ACM.table, rows)}, store)
    export_dump(store, str(tmp_path / "dump"))
    target_store = Store(spark, str(tmp_path / "copy"))
    import_dump(str(tmp_path / "dump"), target_store)
    columns = (*POINT_KEY, "ts", *ACM.columns)
    assert collect_sorted_rows(
        target_store.points(ACM).read(), *columns
    ) == collect_sorted_rows(store.points(ACM).read(), *columns)


def test_truncated_line_fails_import_and_appears_in_error(store, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "1.txt").write_text(
        "RrInterval,device_address=a,user=u1 RrInterval=800 5\nRrInterval,dev"
    )
    with pytest.raises(Exception, match="not a point: RrInterval,dev"):
        import_dump(str(tmp_path / "dump"), store)
    assert store.points(RRI).is_empty()
