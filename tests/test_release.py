"""Public releases and replaced staged copies; the rows are made up here."""

from __future__ import annotations

from collections import Counter, defaultdict

from farebox.operators.release import hide_rare_traits
from farebox.plans.catalog import public_release_2023, weights_2023
from farebox.sources.publish import new_run_path
from farebox.sources.staging import restage, stage_once


def test_traits_show_as_far_as_enough_ids_share_them(spark, scratch):
    rows = [(str(i), "bus", "young", "a", 1) for i in range(3)]
    rows += [("7", "bus", "young", "b", 2)] * 5 + [("8", "bus", "young", None, 2)]  # one ID five times, and one more
    rows += [("9", "bus", "old", "a", 3), (None, "bus", "old", "a", 4)]
    rows += [(str(i), None, None, None, 5) for i in range(3)] + [("x", "rail", "old", "a", 6)]
    table = spark.createDataFrame(rows, "ID string, mode string, age string, work string, w int").repartition(3)
    found = hide_rare_traits(table, ["mode", "age", "work"], f"{scratch}/two", least=2)
    assert found.columns == ["mode", "age", "work", "w"]
    assert Counter(map(tuple, found.collect())) == {
        ("bus", "young", "a", 1): 3, ("bus", "young", None, 2): 6, (None, None, None, 3): 1, (None, None, None, 4): 1,
        (None, None, None, 5): 3, (None, None, None, 6): 1,
    }


def test_released_weights_are_those_of_all_responses(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    released = public_release_2023(spark, folder)
    weights = ["unlinked_weight", "linked_weight"]
    assert released.select(weights).exceptAll(weights_2023(spark, folder).select(weights)).isEmpty()
    groups = defaultdict(int)
    for row in released.collect():
        groups[row[:7]] += 1
    assert min(n for traits, n in groups.items() if any(traits)) >= 10


def test_a_replaced_copy_is_read_from_then_on(spark, scratch):
    numbers = [spark.range(n) for n in (1, 2, 3, 4)]
    assert stage_once(numbers[0], scratch).count() == 1
    assert restage(numbers[1], scratch).count() == 2
    numbers[3].write.parquet(new_run_path(scratch))  # a refresh that stopped before readers changed over
    assert stage_once(numbers[3], scratch).count() == 2
    assert restage(numbers[2], scratch).count() == 3 == stage_once(numbers[3], scratch).count()
