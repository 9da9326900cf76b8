"""Web archives, licences and tool calls, on rows made up for the tests."""

from __future__ import annotations

import io
import json
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from sellerpulse.llm import licenses, tool_calls, warc
from sellerpulse.session import scratch_dir

PAGES = [(1, "http://a.example/x y", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "u", None), (4, "u", ""), (5, "u", "long " * 50_000),
         (6, "u\r\nWARC-Type: x", "a\r\n\r\nb"), (None, "u", "x")]


def test_archives_return_what_was_written(spark, monkeypatch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("first", F.lit("x"))
    packages = warc.write_packages(pages, scratch_dir(spark, "test-archive"), "2025-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_packages(packages).collect()}
    first = {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}
    assert set(found) == set(first)
    for i, _, html in PAGES[:-1]:
        r, payload = found[i], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if first[i] == i else ("revisit", first[i]))
        assert r.payload == (payload if first[i] == i else None)
    assert found[1].url == "http://a.example/x%20y" and found[2].url == "urn:page:2"
    assert warc.read_packages(packages.limit(0)).count() == 0


def test_small_pages_are_all_responses(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert {r.page_id for r in warc.first_pages(pages, least_bytes=5).collect()} == {2}


def test_members_of_a_large_archive():
    """Python's own writer notes sizes in ZIP64 fields when told to expect a large member."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"0123456789")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("small", b"abc")
        package.comment = b"a note"
    file = pa.BufferReader(out.getvalue())
    found = warc.members(file)
    assert set(found) == {"big", "small"}
    assert [file.read_at(m.size, m.start) for m in (found["big"], found["small"])] == [b"0123456789", b"abc"]


def test_licenses_are_stated_or_inherited(spark):
    mit, apache = "Released under the MIT License.", "# Licensed under the Apache License, Version 2.0."
    files = {
        "a/LICENSE": mit, "a/x.py": "the of license and", "a/b/c/y.py": None, "a/b/z.py": f"code\n{apache}\ncode",
        "a/b/COPYING.txt": "no licence named here", "d/e.py": "", "LICENSE-notes/f.py": mit, "g/x": "words " * 100_000,
        "a/d/LICENSE.md": apache, "a/d/LICENSE.txt": apache, "a/d/e/f/g.py": "x",
        "a/h/license.py": "x = 1", "a/h/i.py": "x"}
    found = licenses.scan_licenses(spark.createDataFrame([*files.items(), (None, mit)], "path string, text string"))
    got = {r.path: (r.license, r.stated_in) for r in found.collect()}
    inherited = {"a/x.py": "a/LICENSE", "a/b/c/y.py": "a/b/COPYING.txt", "a/d/e/f/g.py": "a/d/LICENSE.md",
                 "a/h/license.py": "a/LICENSE", "a/h/i.py": "a/LICENSE"}
    own = {"a/LICENSE": "MIT", "a/b/z.py": "Apache-2.0", "LICENSE-notes/f.py": "MIT", "a/d/LICENSE.md": "Apache-2.0",
           "a/d/LICENSE.txt": "Apache-2.0", "a/b/COPYING.txt": None}  # not recognised, so unknown below it too
    assert got == ({p: (own[source], source) for p, source in inherited.items()} | {p: (x, p) for p, x in own.items()}
                   | {"d/e.py": (None, None), "g/x": (None, None), None: ("MIT", None)})


def test_licenses_are_found_within_lines_and_across_them(spark):
    files = {
        "a": "This project is released under the MIT License, like most of ours.", "d": "We have a license to sell the software.",
        "b": "# This software is licensed under the Apache\n#   License, Version 2.0.", "e": "MIT",
        "c": "x = 1; // Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files, to deal in the software without restriction"}
    rows = [*files.items(), *((f"f{n}", f"this project is one of the many {n}") for n in range(2000))]
    found = licenses.stated_licenses(spark.createDataFrame(rows, "path string, text string")).where("license is not null")
    assert {r.path: r.license for r in found.collect()} == {"a": "MIT", "b": "Apache-2.0", "c": "MIT"}


def test_versions_and_variants_of_licenses():
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"
    matcher = licenses.Matcher(licenses.PASSAGES, {b"the": 9000, b"license": 300, b"under": 3000}, 10_000, 0.8)
    for text, name in {
            "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
            "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
            "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
            gnu.format("General Public License", 2): "GPL-2.0", gnu.format("Lesser General Public License", 2.1): "LGPL-2.1",
            "subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0", "under the terms of the FOO License": None,
            "you may not use this file except in compliance with the License": None,
            "// SPDX-License-Identifier: Apache-2.0 OR MIT": "Apache-2.0 OR MIT"}.items():
        assert matcher.best(text.encode())[0] == name, text


TOOLS = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "number"}}, "required": ["x"], "additionalProperties": False}}


def call(i, arguments, name="add"):
    return {"id": i, "name": name, "arguments": arguments}


def test_tool_calls_are_linked_checked_and_ordered(spark):
    rows = [
        (1, 0, "user", "hi", None, None), (1, 1, "tool", "3", None, "b"),
        (1, 2, "assistant", None, [call("a", '{"y": 1.5, "x": 1}'), call("b", '{"x": "1", "z": 0}')], None),
        (1, 3, "user", "next", None, None), (1, 4, "tool", "2", None, "a"), (1, 5, "tool", "?", None, "lost"),
        (1, 6, "assistant", "", [call("a", "{"), call(None, "{}", "other"), call("c", "[1]")], None), (2, 0, None, None, None, None),
        (2, 1, "tool", "x", None, None)]
    schema = ("conv_id long, turn long, role string, text string, "
              "tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string")
    found = tool_calls.format_tool_calls(spark.createDataFrame(rows, schema), TOOLS).orderBy("conv_id", "place").collect()
    assert [(r.kind, r.call_id, r.problem) for r in found] == [
        ("message", None, None), ("message", None, None), ("call", "a", None), ("result", "a", None),
        ("call", "b", "x is not of type integer; unknown: z"), ("result", "b", None), ("message", None, None),
        ("result", "lost", "no call"), ("message", None, None),
        ("call", "a", "identifier is used before; arguments are no JSON object"), ("call", None, "no result; unknown tool"),
        ("call", "c", "no result; arguments are no JSON object"), ("message", None, None), ("result", None, "no call")]
    assert found[2].item == '{"arguments":{"x":1,"y":1.5},"id":"a","name":"add","role":"assistant"}'
    assert json.loads(found[9].item)["arguments"] == "{"


def test_arguments_are_checked_in_depth(spark):
    place = {"type": "object", "properties": {"lat": {"type": "number", "minimum": -90, "maximum": 90}}, "required": ["lat"]}
    tools = {"go": {"properties": {
        "by": {"enum": ["car", "foot", 1]}, "stops": {"type": "array", "items": place, "maxItems": 2}, "start": place,
        "note": {"type": ["string", "null"], "maxLength": 3}, "any": {"description": "no type"}}}}
    wanted = {
        '{"by": "car", "stops": [{"lat": 1}], "start": {"lat": 2.5}, "note": null, "any": [1]}': None, '{"by": 1.0, "note": "abc"}': None,
        '{"by": "boat"}': 'by is not one of ["car", "foot", 1]', '{"start": {}}': "start.lat is missing",
        '{"stops": [{"lat": 1}, {"lat": 100}]}': "stops[].lat is more than 90", '{"stops": [3]}': "stops[] is not of type object",
        '{"stops": [{"lat": 1}, {"lat": 1}, {"lat": 1}]}': "stops has more items than 2",
        '{"start": {"lat": "x"}}': "start.lat is not of type number", '{"note": 5}': "note is not of type string or null",
        '{"note": "long"}': "note is longer than 3"}
    rows = spark.createDataFrame([(x,) for x in wanted], "arguments string")
    found = rows.select("arguments", tool_calls.check_arguments(F.lit("go"), F.col("arguments"), tools).alias("problem"))
    assert {r.arguments: r.problem for r in found.collect()} == wanted


def test_no_files_have_no_licenses(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_many_tasks_read_one_archive(spark, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 1000)
    pages = spark.range(60).selectExpr("id as page_id", "'u' as url", "repeat(uuid(), 5) as html").coalesce(1)
    packages = warc.write_packages(pages, scratch_dir(spark, "test-archive"), "2025-01-01T00:00:00Z")
    found = warc.read_packages(packages).select("page_id", "payload_bytes", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in found) == list(range(60)) and {r.payload_bytes for r in found} == {180}
    assert packages.count() == 1 and len({r.task for r in found}) > 5
