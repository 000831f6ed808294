"""Tests that FileSet acts as a set of file names and keeps version metadata and query plans small at any file count."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from evenkeel.jvm import java_class
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.versions import Change
from tests.support import to_multiset, executed_plan


def names(part_numbers, counter=0):
    return {
        f"write/part-{part_number:05d}-0a1b-c{counter:03d}.snappy.parquet"
        for part_number in part_numbers
    }


@pytest.fixture(scope="module")
def everything():
    return names(
        [*range(250), *range(32_760, 32_780), *range(99_990, 100_010)]
    ) | names(range(30), counter=1)


@pytest.fixture(scope="module")
def some(everything):
    return set(random.Random(1).sample(sorted(everything), 120)) | names(
        range(100, 200)
    )


def test_set_operations_and_json_round_trip(everything, some):
    other = names(range(0, 400, 3))
    left = FileSet.named(some)
    right = FileSet.named(other)
    assert [set(left | right), set(left & right), set(left - right)] == [
        some | other,
        some & other,
        some - other,
    ]
    assert len(left) == len(some) and not left - FileSet.named(everything)
    assert FileSet.from_json(left.to_json()) == left


def test_file_set_builds_from_and_filters_dataframe(frame, everything, some):
    file_set = FileSet.of(frame([(file,) for file in [*some, *some]], "file string"))
    assert file_set == FileSet.named(some)
    assert to_multiset(
        file_set.keep(frame([(file,) for file in everything], "file string"))
    ) == to_multiset((file,) for file in some)


def test_glob_matches_only_member_files(spark, everything, some):
    pattern = java_class(spark, "org.apache.hadoop.fs.GlobPattern")(
        FileSet.named(some).glob()
    )
    assert {file for file in everything if pattern.matches(Path(file).name)} == some
    assert len(FileSet.named(names(range(7, 90_000))).glob()) < 300


def test_replacing_100k_files_keeps_metadata_small_and_adds_no_plan_filter(
    spark, table
):
    initial_version = table.create(spark.range(0, 50, 1, 50))
    (folder,) = initial_version.folders
    (series,) = folder.files.series
    # Add 100,000 fake files to the version metadata, then mark them as replaced in the next version.
    fake_files = FileSet({series: (2**100_000 - 1) << 50})
    padded_version = replace(
        initial_version,
        folders=(replace(folder, files=folder.files | fake_files, written=100_050),),
    )
    compacted_version = table.publish(
        padded_version.successor(Change("COMPACT"), replaced=fake_files)
    )
    assert (
        compacted_version.change.files_replaced == 100_000
        and len(compacted_version.to_json()) < 1500
    )
    assert table.read().count() == 50
    assert "Filter " not in executed_plan(
        table.read()
    ) and "file_name" not in executed_plan(table.read())
