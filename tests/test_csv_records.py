"""Reading quoted CSV in byte ranges.  All records are made up for the tests."""

import csv
import io
import random

import pytest

from paysift.sources.csv_files import SOURCE_CSV_SCHEMA, read_transactions
from paysift.sources.csv_records import ends_inside, read_records

ODD = ['plain', '', 'a "word" inside', 'two\nlines', '\n', 'comma, "quote",\n"next"', '""', 'ends in "', 'Ｃ12 é', ' padded ', '\n\n,\n', '"', 'back\\slash"\n']


def records(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, rng.choice(ODD), i / 8, rng.choice(ODD), None, 0.1, rng.choice(ODD), 1e300, 2.5, i % 2, 0) for i in range(n)]


def write(path, rows, end="\n"):
    out = io.StringIO()
    table = csv.writer(out, lineterminator=end, quoting=csv.QUOTE_NOTNULL)
    table.writerow(SOURCE_CSV_SCHEMA.names)
    table.writerows(rows)
    path.write_text(out.getvalue(), newline="")


@pytest.fixture()
def small_ranges(spark):
    held = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in held:
        spark.conf.set(k, "97")
    yield
    for k, v in held.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_in_many_ranges(spark, tmp_path, small_ranges, end):
    rows = records(150, 1)
    write(tmp_path / "b.csv", rows[:100], end)
    write(tmp_path / "c.csv", rows[100:], end)
    write(tmp_path / "a.csv", [])
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "blank.csv").write_text("\n\n")
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
    got = read_transactions(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(rows)]


def test_quotes_inside_plain_fields_are_text(spark, tmp_path, small_ranges):
    lines = ["x,y"] + [f'5" pipe,{i}' for i in range(40)] + ['"a ""b""\nc" rest,1', "", 'last,"']
    (tmp_path / "a.csv").write_text("\n".join(lines) + '\nopen"')
    got = [r.record for r in read_records(spark, str(tmp_path)).orderBy("row_id").collect()]
    assert got == lines[1:42] + ['last,"\nopen"']


@pytest.mark.parametrize("line, outside, inside", [
    ("a,b", False, True), ('"a', True, False), ('"a"', False, False), ('"a""', True, False), ('a"b', False, False), ('a,"b', True, False), ('"a" x,"', True, True), ('', False, True)])
def test_quotes_of_a_line(line, outside, inside):
    assert (ends_inside(line, False), ends_inside(line, True)) == (outside, inside)
