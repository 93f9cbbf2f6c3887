"""Virtual-slot sharding: stability, growth, gapless places and even bytes."""

import zlib
from collections import defaultdict

import pytest

from marquee.llm import sharding


@pytest.fixture(scope="module")
def placed(spark):
    rows = [(i, "x" * (i * 37 % 501) + "é", "extra") for i in range(3000)] + [(None, None, None), (5, "", "a"), (5, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    records = sharding.text_records(docs, 512)
    current = sharding.first_map(spark, 6, 512)
    return records, current, sharding.place(records, current, ["doc_id"])


def test_every_row_is_placed_without_gaps(placed):
    by_shard = defaultdict(list)
    for r in placed[2].collect():
        by_shard[r.shard].append(r.slot)
    assert sum(map(len, by_shard.values())) == 3003 and set(by_shard) == set(range(6))
    for slots in by_shard.values():
        assert sorted(slots) == list(range(len(slots)))


def test_sizes_and_checksums(spark):
    got = sharding.text_records(spark.createDataFrame([(1, "né"), (2, None)], "doc_id long, text string"))
    assert [(r.size, r.text_crc32) for r in got.orderBy("doc_id").collect()] == [(11, zlib.crc32("né".encode())), (8, 0)]


def test_a_new_shard_only_receives(placed):
    old = {r.virtual_slot: r.shard for r in placed[1].collect()}
    new = {r.virtual_slot: r.shard for r in sharding.add_shard(placed[1], 6).collect()}
    moved = [s for s in old if new[s] != old[s]]
    assert {new[s] for s in moved} == {6}
    assert abs(len(moved) - 512 / 7) < 6


def test_bytes_even_out(placed, tmp_path):
    records, current, _ = placed
    sizes = sharding.slot_sizes(records)
    skewed = current.selectExpr("version", "virtual_slot", "cast(if(virtual_slot < 300, 0, shard) as int) shard")
    path = str(tmp_path / "map")
    sharding.save_map(skewed, path)
    even = sharding.save_map(sharding.even_out_bytes(skewed, sizes, 6), path)
    held = defaultdict(int)
    by_slot = {r.virtual_slot: r.bytes for r in sizes.collect()}
    for r in even.collect():
        assert r.version == 2
        held[r.shard] += by_slot.get(r.virtual_slot, 0)
    mean = sum(held.values()) / 6
    assert max(abs(b - mean) for b in held.values()) < 3 * max(by_slot.values())


def test_empty_table(spark):
    records = sharding.text_records(spark.createDataFrame([], "doc_id long, text string"))
    assert sharding.place(records, sharding.first_map(spark, 4), ["doc_id"]).count() == 0
