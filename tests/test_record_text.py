"""Fields of raw records keep the text of the line."""

import json
import random

from roadlog.sources import feed



def value(r):
    """A made-up JSON value as text, and the field text expected for it."""
    number = r.choice(["12.50", "-0.0", "31.145110", "1e5", "7", "-97.10", "0.10E+2"])
    kind = r.randrange(8)
    if kind < 3:
        text = r.choice(["x", "", "12.50", 'a "quoted" one', "tab\t, [1] {2}", '"latitude": 5', "\\", "Ñandú", "x" * 9000])
        return json.dumps(text, ensure_ascii=r.random() < 0.5), text
    if kind == 3:
        return "null", None
    if kind == 4:
        return (t := r.choice(["true", "false"])), t
    if kind == 5:
        nested = r.choice(['{"latitude": %s, "b":"}{"}', '{ "coordinates":[%s,  1.0] }', '[{"address":%s},[]]']) % number
        return nested, nested
    return number, number


def record(r):
    names = [n for n in feed.KNOWN_FIELDS + ["agency", "Latitude"] if r.random() < 0.7]
    r.shuffle(names)
    space = r.choice(["", " ", "\t", "\n "])
    parts, expected = [], dict.fromkeys(feed.KNOWN_FIELDS)
    for name in names:
        text, want = value(r)
        parts.append(f'"{name}"{space}:{space}{text}')
        if name in expected:
            expected[name] = want
    return "{" + space + f"{space},{space}".join(parts) + "}", expected


def test_every_field_keeps_its_text(spark):
    r = random.Random(8)
    lines, expected = [], {}
    for i in range(600):
        found = [record(r) for _ in range(r.choice([1, 1, 1, 2, 5]))]
        lead = r.choice(["", " ", "\t", "\r\n "])
        if len(found) == 1 and r.random() < 0.7:
            body = found[0][0]
        else:
            body = "[" + r.choice([",", " ,\n"]).join(t for t, _ in found) + "]"
        lines.append(("f", 1, i, lead + body + lead))
        expected |= {(i, n): want for n, (_, want) in enumerate(found, 1)}
    table = spark.createDataFrame(lines, "file_path string, landed_at int, line_no bigint, body string")
    rows = feed.parse_lines(table, keep=()).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert not row.malformed, lines[row.line_no]
        assert {n: row[n] for n in feed.KNOWN_FIELDS} == expected[row.line_no, row.element_no], lines[row.line_no]


def test_malformed_arrays_give_one_row(spark):
    """Lines made up for the test, whole records and all."""
    bodies = ['[{"address":"a"},{"address":"b"}', '[{"address":"a"}] x', "[null]", "\t<html>{}{}</html>"]
    table = spark.createDataFrame([("f", 1, i, b) for i, b in enumerate(bodies)], "file_path string, landed_at int, line_no bigint, body string")
    rows = feed.parse_lines(table, keep=()).collect()
    assert sorted((r.line_no, r.element_no, r.malformed, r.address) for r in rows) == [(i, 1, True, None) for i in range(len(bodies))]
