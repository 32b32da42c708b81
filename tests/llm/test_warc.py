"""Archives: an exact round trip, deduplicated payloads, the same files every time."""

from __future__ import annotations

import os
import tempfile
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1

import pytest

from linewise.llm import warc

SCHEMA = "page_id long, url string, html string, name string"
PAGES = [(i, f"http://a.org/{i}", f"<p>{i % 40} é</p>" * (i % 7 + 1)) for i in range(300)] + [
    (1000, None, None), (1001, "http://b.org/", ""), (1002, "http://b.org/\r\nWARC-Type: x", "a\r\n\r\nb"),
    (1003, "http://c.org/ü", "long " * 200_000), (None, "http://d.org", "no id"), (None, None, "no id"),
    (1004, "http://e.org/1", "twice"), (1004, "http://e.org/2", "twice"), (900, "http://e.org/3", "twice"),
]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def folder():
    return tempfile.mkdtemp(prefix="archive-") + "/new"


def files_in(path):
    names = sorted(n for n in os.listdir(path) if n.endswith(".warc.gz"))
    return {n: open(f"{path}/{n}", "rb").read() for n in names}


def test_round_trip_with_revisits(spark):
    path = folder()
    manifest = warc.write_archive(frame(spark, PAGES).repartition(5), path, shard_bytes=20_000,
                                  file_bytes=3000).collect()
    files = files_in(path)
    assert {m.name: m.bytes for m in manifest} == {n: len(data) for n, data in files.items()}
    assert sum(m.records for m in manifest) == len(PAGES)
    assert len({n[:7] for n in files}) > 1 and any(n.endswith("-0001.warc.gz") for n in files)
    assert all(m.bytes <= 3000 or m.records == 1 for m in manifest)

    rows = warc.read_archive(spark, path, payloads=True).collect()
    expected = sorted((str(i), len((h or "").encode()), b32encode(sha1((h or "").encode()).digest()).decode())
                      for i, _, h in PAGES)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in rows) == expected
    groups = defaultdict(list)
    for r in rows:
        groups[r.payload_digest].append(r)
    texts = {b32encode(sha1((h or "").encode()).digest()).decode(): h or "" for _, _, h in PAGES}
    for digest, group in groups.items():
        responses = [r for r in group if r.record_type == "response"]
        if all(r.page_id is None for r in group):
            assert len(responses) == len(group)
            continue
        [response] = responses
        assert response.page_id == max(r.page_id for r in group)
        assert response.html == texts[digest] and response.refers_to is None
        assert all(r.refers_to == response.page_id and r.html == "" for r in group if r is not response)


def test_files_do_not_depend_on_partitions(spark):
    paths = [folder(), folder()]
    for path, parts in zip(paths, (2, 7), strict=True):
        warc.write_archive(frame(spark, PAGES).repartition(parts), path, shard_bytes=9000)
    assert files_in(paths[0]) == files_in(paths[1])


def test_every_shard_has_its_own_task(spark):
    path = folder()
    pages = [(i, "u", f"{i:04d}" * 25) for i in range(80)]
    warc.write_archive(frame(spark, pages), path, shard_bytes=1000)
    parts = [n for n in os.listdir(f"{path}/manifest") if n.startswith("part-")]
    assert len({n[:7] for n in files_in(path)}) == len(parts) == 8


def test_object_stores_by_the_name_of_sparks_connector(monkeypatch):
    asked = []
    monkeypatch.setattr(warc.fs, "FileSystem", type("Asked", (), {"from_uri": asked.append}))
    for folder_name in ("s3a://crawl/new", "s3://crawl/new", "file:///crawl/s3a://x"):
        warc._storage(folder_name)
    assert asked == ["s3://crawl/new", "s3://crawl/new", "file:///crawl/s3a://x"]


def test_small_payloads_are_always_stored(spark):
    path = folder()
    warc.write_archive(frame(spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]),
                       path, least_bytes=4)
    found = {r.page_id: r.record_type for r in warc.read_archive(spark, path).collect()}
    assert found == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_damage_is_noticed(spark):
    # The archive is damaged on purpose.
    record = warc._record(1, "u", b"payload", b32encode(sha1(b"payload").digest()).decode(), 0, None, warc.DATE)
    import io
    with pytest.raises(ValueError, match="damaged"):
        list(warc._records(io.BytesIO(record.replace(b"payload\r\n", b"pAyload\r\n"))))


def test_no_pages(spark):
    path = folder()
    assert warc.write_archive(frame(spark, []), path).collect() == []
    assert warc.read_archive(spark, path).collect() == []
