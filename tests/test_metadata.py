"""Checkpoint metadata, on records written here by its format and on the whole table."""

import struct
from collections import defaultdict

import pytest

from keyledger.plans import metadata


def record(checkpoint, operators, version=1):
    out = struct.pack(">iqi", version, checkpoint, len(operators))
    for name, entries in operators.items():
        out += name.encode().ljust(16, b"\0") + struct.pack(">iii", 4, 128, len(entries))
        out += b"".join(struct.pack(">iq", *e) for e in entries)
    return out


GOOD = record(7, {"map": [(0, 10), (3, 1 << 40)], "idle": []})


def test_entries_of_a_record():
    name = b"map".ljust(16, b"\0").hex()
    assert metadata.state_entries(GOOD) == [(7, name, 4, 128, 0, 10), (7, name, 4, 128, 3, 1 << 40)]
    assert metadata.state_entries(record(7, {})) == []


@pytest.mark.parametrize("bad", [b"", GOOD[:-1], GOOD[:20], GOOD + b"\0", record(7, {}, version=2)])
def test_damaged_records_are_refused(bad):
    with pytest.raises(ValueError):
        metadata.state_entries(bad)


def test_growth_from_first_to_newest_checkpoint(spark):
    entries = spark.createDataFrame(
        [("p1", 1, "a", 2, 8, 0, 10), ("p3", 3, "a", 2, 8, 0, 5), ("p3", 3, "a", 2, 8, 1, 15), ("p2", 2, "a", 2, 8, 0, 99),
         ("p1", 1, "z", 2, 8, 0, 0), ("lost", 9, "a", 2, 8, 0, 1)], metadata.ENTRY_SCHEMA)
    known = spark.createDataFrame([("p1", "j", 1), ("p2", "j", 2), ("p3", "j", 3)],
                                  "pointer string, job_id string, checkpoint_id bigint")
    assert sorted(map(tuple, metadata.state_growth(entries, known).collect())) == [
        ("j", "a", 3, 1, 3, 10, 20, 2.0, 0.75), ("j", "z", 1, 1, 1, 0, 0, None, None)]


def test_every_sound_record_of_the_table_is_decoded(spark, sf001):
    sizes = defaultdict(int)
    for pointer, data in spark.read.parquet(f"{sf001}/checkpoint_metadata.parquet").collect():
        try:
            sizes[pointer] += sum(e[-1] for e in metadata.state_entries(bytes(data or b"")))
        except ValueError:
            continue
    found = metadata.decode_checkpoint_metadata(spark, sf001).groupBy("pointer").sum("state_bytes").collect()
    assert found and {p: n for p, n in found} == {p: n for p, n in sizes.items() if n}
